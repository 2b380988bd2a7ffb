"""How far published totals trail the posts they count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.operators.changelog import count_message_parse
from hashtide.operators.lateness import judged_occurrences

SLOT_S = 60


def count_message_lag(messages: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per count message, the delay since the latest arrival of a post it counts.

    ``latest_arrival`` is the last arrival, up to the message's own time, of a
    kept occurrence of its hashtag and hour; it and ``lag_s`` are null when
    there is none or the message is unusable.

    The search runs in one-minute slots of arrival time: first within the
    message's slot, then over the maxima of earlier slots. So a hot hashtag's
    hour is spread over many tasks.
    """
    arrivals = (
        judged_occurrences(envelopes)
        .where("kept")
        .select("hashtag", F.timestamp_millis("start_ms").alias("window_start"), F.col("timestamp").alias("at"))
        .distinct()
    )
    sent = count_message_parse(messages).select(
        "partition", "offset", "hashtag", "window_start", F.col("timestamp").alias("at"), F.lit(True).alias("is_message")
    )
    slot = F.floor(F.unix_seconds("at") / SLOT_S).alias("slot")
    both = sent.unionByName(arrivals.withColumn("arrival", F.col("at")), allowMissingColumns=True).select("*", slot)

    in_slot = Window.partitionBy("hashtag", "window_start", "slot")
    up_to_now = in_slot.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = both.withColumn("latest", F.max("arrival").over(up_to_now)).withColumn("slot_latest", F.max("arrival").over(in_slot))

    earlier = Window.partitionBy("hashtag", "window_start").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = marked.groupBy("hashtag", "window_start", "slot").agg(F.max("slot_latest").alias("slot_latest"))
    before = slots.select("hashtag", "window_start", "slot", F.max("slot_latest").over(earlier).alias("before"))

    latest = F.coalesce("latest", "before")
    return (
        marked.where("is_message")
        .join(before, ["hashtag", "window_start", "slot"], "left")
        .select(
            "partition", "offset", "hashtag", "window_start",
            latest.alias("latest_arrival"),
            ((F.unix_micros("at") - F.unix_micros(latest)) / 1_000_000).alias("lag_s"),
        )
    )
