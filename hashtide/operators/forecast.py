"""Next-day hourly volume forecast for the busiest hashtags.

A seasonal mean: the forecast for hour ``h`` of the next day is the weighted
mean count at hour-of-day ``h`` over all days of history, with hours that had
no occurrence counted as zero. A day's weight halves every ``half_life``
days. It needs only aggregates of the hourly counts, so it scales with the
number of (tag, hour) groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.operators.counts import occurrences, windowed_counts
from hashtide.schemas import DAY_MS, HOUR_MS


def plausible_hourly_counts(envelopes: DataFrame) -> DataFrame:
    """Hourly counts without posts dated over a day after they arrived, which would move the forecast."""
    seen = occurrences(envelopes, "timestamp").where(F.col("dt") <= F.unix_millis("timestamp") + F.lit(DAY_MS))
    return windowed_counts(seen.select("dt", "hashtag"), HOUR_MS)


def busiest_hashtags(hourly: DataFrame, top: int) -> DataFrame:
    """The ``top`` tags by total occurrences (a top-k report; ties broken by tag)."""
    totals = hourly.groupBy("hashtag").agg(F.sum("count").alias("total"))
    return totals.orderBy(F.col("total").desc(), F.col("hashtag")).limit(top)


def seasonal_forecast(hourly: DataFrame, top: int = 20, half_life: float = 3.0, until_ms: int | None = None) -> DataFrame:
    """Forecast per (hashtag, hour of the next day) from ``hourly`` counts.

    ``until_ms`` ends the history (exclusive, rounded down to a day); by
    default the day after the last hour seen. Returns ``hashtag,
    window_start, window_end, forecast``.
    """
    h = hourly.select("hashtag", F.unix_millis("window_start").alias("start_ms"), "count")
    if until_ms is None:
        end = h.agg(((F.max("start_ms") / DAY_MS).cast("long") + 1) * DAY_MS).alias("end")
        end_col = end.scalar()
    else:
        end_col = F.lit(until_ms - until_ms % DAY_MS)
    busiest = F.broadcast(busiest_hashtags(hourly, top).select("hashtag"))
    past = h.where(F.col("start_ms") < end_col).withColumn("age", F.floor((end_col - 1 - F.col("start_ms")) / DAY_MS))
    fade = 0.5 ** (1 / half_life)
    per_hour = past.join(busiest, "hashtag").groupBy("hashtag", F.pmod(F.col("start_ms"), F.lit(DAY_MS)).alias("hour_ms")).agg(
        F.sum(F.col("count") * F.pow(F.lit(fade), F.col("age"))).alias("weighted")
    )
    days = past.agg((F.max("age") + 1).alias("days")).scalar()
    all_weights = (1 - F.pow(F.lit(fade), days)) / (1 - fade)
    # Every hour of the next day for each busy tag, so quiet hours forecast 0.
    grid = busiest.select("hashtag", F.explode(F.sequence(F.lit(0), F.lit(23 * HOUR_MS), F.lit(HOUR_MS))).alias("hour_ms"))
    return grid.join(per_hour, ["hashtag", "hour_ms"], "left").select(
        "hashtag",
        F.timestamp_millis(end_col + F.col("hour_ms")).alias("window_start"),
        F.timestamp_millis(end_col + F.col("hour_ms") + F.lit(HOUR_MS)).alias("window_end"),
        F.coalesce(F.col("weighted") / all_weights, F.lit(0.0)).alias("forecast"),
    )
