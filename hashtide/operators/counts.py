"""Hashtag occurrence counts over decoded records.

An occurrence is one element of a record's ``hashtags`` at the record's
event time ``dt`` (epoch milliseconds, UTC). Tags are exact strings unless
a function says it folds them. Batch counts bucket ``dt`` with integer
arithmetic, which is exact for any instant and independent of the session
time zone; every count is a hash aggregate with a map-side partial step, so
a hot tag is pre-summed in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashtide.functions.columns import fold_tag, to_event_time, window_floor
from hashtide.operators.messages import decoded_records
from hashtide.schemas import DAY_MS, HOUR_MS

QUARTER_HOUR_MS = 900_000


def occurrences(envelopes: DataFrame, *extra: str) -> DataFrame:
    """One row per hashtag element of each decodable message: ``dt, hashtag`` (+ extras).

    ``extra`` names envelope or record columns to carry (``partition``,
    ``offset``, ``timestamp``, ``author``, ``id``...).
    """
    envelope_cols = [c for c in extra if c in envelopes.columns and c != "key"]
    record_cols = [c for c in extra if c not in envelope_cols]
    fields = ("dt", *[c for c in record_cols if c != "author"], "hashtags")
    recs = decoded_records(envelopes, *envelope_cols, fields=fields)
    return recs.select(*envelope_cols, *record_cols, "dt", F.explode("hashtags").alias("hashtag"))


def explode_hashtags(envelopes: DataFrame) -> DataFrame:
    """Per hashtag element: its 0-based position, the record's event time and the tag."""
    recs = decoded_records(envelopes, "partition", "offset", fields=("dt", "hashtags"))
    return recs.select(
        "partition", "offset", to_event_time("dt").alias("event_time"), F.posexplode("hashtags").alias("pos", "hashtag")
    ).select("partition", "offset", "pos", "event_time", "hashtag")


def tumbling_window(exploded: DataFrame, length_us: int = HOUR_MS * 1000) -> DataFrame:
    """Epoch-aligned ``[window_start, window_end)`` of each occurrence's event time."""
    start = window_floor("event_time", length_us)
    return exploded.select(
        "partition", "offset", "pos", start.alias("window_start"), (start + F.expr(f"INTERVAL {length_us} MICROSECONDS")).alias("window_end")
    )


def _bucket_ms(dt: Column, length_ms: int) -> Column:
    return dt - F.pmod(dt, F.lit(length_ms))


def _bounds(start_ms: str, length_ms: int) -> list[Column]:
    return [
        to_event_time(F.col(start_ms)).alias("window_start"),
        to_event_time(F.col(start_ms) + F.lit(length_ms)).alias("window_end"),
    ]


def windowed_counts(occ: DataFrame, length_ms: int, tag: str = "hashtag", **further: Column) -> DataFrame:
    """Occurrences per epoch-aligned window of ``length_ms`` and tag, and any ``further`` aggregates by name."""
    return (
        occ.where(to_event_time("dt").isNotNull())
        .groupBy(_bucket_ms(F.col("dt"), length_ms).alias("start_ms"), tag)
        .agg(F.count(F.lit(1)).alias("count"), *[column.alias(name) for name, column in further.items()])
        .select(*_bounds("start_ms", length_ms), tag, "count", *further)
    )


def hourly_hashtag_counts(envelopes: DataFrame) -> DataFrame:
    """Occurrences per one-hour event-time window and exact hashtag; nothing is late in a table."""
    return windowed_counts(occurrences(envelopes), HOUR_MS)


def daily_hashtag_counts(envelopes: DataFrame) -> DataFrame:
    """Occurrences per UTC day of event time and hashtag."""
    return windowed_counts(occurrences(envelopes), DAY_MS)


def sliding_window_counts(envelopes: DataFrame, length_ms: int = HOUR_MS, slide_ms: int = QUARTER_HOUR_MS) -> DataFrame:
    """Occurrences in windows of ``length_ms`` starting every ``slide_ms``.

    Each occurrence is pre-counted per slide bucket first, then fanned out to
    the ``length / slide`` windows holding it, so the fan-out multiplies
    bucket counts rather than raw rows.
    """
    if length_ms % slide_ms:
        raise ValueError("window length must be a multiple of the slide")
    per_slot = (
        occurrences(envelopes)
        .where(to_event_time("dt").isNotNull())
        .groupBy(_bucket_ms(F.col("dt"), slide_ms).alias("slot"), "hashtag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fanned = per_slot.select(
        "slot", "hashtag", "n", F.explode(F.sequence(F.lit(0), F.lit(length_ms // slide_ms - 1))).alias("k")
    ).select((F.col("slot") - F.col("k") * F.lit(slide_ms)).alias("start_ms"), "hashtag", "n")
    return (
        fanned.groupBy("start_ms", "hashtag")
        .agg(F.sum("n").alias("count"))
        .select(*_bounds("start_ms", length_ms), "hashtag", "count")
        .where(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
    )


def normalized_hourly_counts(envelopes: DataFrame) -> DataFrame:
    """Hourly counts with tags folded (NFC, then Unicode lower case).

    Raw tags are summed per hour first, so the folding UDF sees one row per
    (hour, spelling) instead of one per occurrence.
    """
    raw = (
        occurrences(envelopes)
        .where(to_event_time("dt").isNotNull())
        .groupBy(_bucket_ms(F.col("dt"), HOUR_MS).alias("start_ms"), "hashtag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        raw.groupBy("start_ms", fold_tag("hashtag").alias("tag"))
        .agg(F.sum("n").alias("count"))
        .select(*_bounds("start_ms", HOUR_MS), "tag", "count")
    )


def hashtag_case_variants(envelopes: DataFrame) -> DataFrame:
    """Raw spellings of each folded tag with their occurrences, for tags spelled two or more ways."""
    spellings = occurrences(envelopes).groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    folded = spellings.select(fold_tag("hashtag").alias("tag"), F.col("hashtag").alias("variant"), "occurrences")
    variants = Window.partitionBy("tag")
    return (
        folded.withColumn("n", F.count(F.lit(1)).over(variants))
        .where(F.col("n") >= 2)
        .select("tag", "variant", "occurrences")
    )


def distinct_post_hourly_counts(envelopes: DataFrame) -> DataFrame:
    """Per hour and hashtag, the distinct record ids carrying it (retries and repeats count once)."""
    occ = occurrences(envelopes, "id").where(to_event_time("dt").isNotNull())
    # Deduplicate (hour, tag, id) first, so the distinct count is a plain count.
    keyed = occ.select(_bucket_ms(F.col("dt"), HOUR_MS).alias("start_ms"), "hashtag", "id").distinct()
    return (
        keyed.groupBy("start_ms", "hashtag")
        .agg(F.count("id").alias("posts"))
        .select(*_bounds("start_ms", HOUR_MS), "hashtag", "posts")
    )


def hourly_distinct_authors(envelopes: DataFrame) -> DataFrame:
    """Per hour and hashtag, distinct non-null authors (null keys are not authors)."""
    occ = occurrences(envelopes, "author").where(to_event_time("dt").isNotNull())
    keyed = occ.select(_bucket_ms(F.col("dt"), HOUR_MS).alias("start_ms"), "hashtag", "author").distinct()
    return (
        keyed.groupBy("start_ms", "hashtag")
        .agg(F.count("author").alias("authors"))
        .select(to_event_time(F.col("start_ms")).alias("window_start"), "hashtag", "authors")
    )


def hashtag_counts_per_author(envelopes: DataFrame) -> DataFrame:
    """Occurrences per (author key, hashtag); a null key is its own author group."""
    return occurrences(envelopes, "author").groupBy("author", "hashtag").agg(F.count(F.lit(1)).alias("count"))


def hashtag_first_seen(envelopes: DataFrame) -> DataFrame:
    """Per hashtag: earliest event time, earliest broker arrival, total occurrences."""
    occ = occurrences(envelopes, "timestamp")
    return occ.groupBy("hashtag").agg(
        F.min(to_event_time("dt")).alias("first_event"),
        F.min("timestamp").alias("first_arrival"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def hashtag_hour_over_hour(hourly: DataFrame) -> DataFrame:
    """Each hourly count beside the same tag's count one hour earlier (0 if absent).

    A window over each tag's hours looks back exactly one hour; it holds one
    row per hour of the archive, and the topic is decoded once.
    """
    hour_before = Window.partitionBy("hashtag").orderBy(F.unix_seconds("window_start")).rangeBetween(-3600, -3600)
    previous = F.coalesce(F.max("count").over(hour_before), F.lit(0).cast("bigint"))
    return hourly.select(
        "window_start",
        "hashtag",
        "count",
        previous.alias("previous"),
        F.when(previous != 0, F.col("count") / previous).alias("growth"),
    )


def hashtag_burst_detection(hourly: DataFrame, hours: int = 24, deviations: int = 3, min_count: int = 5) -> DataFrame:
    """Hours in which a tag is used far more than in the ``hours`` before.

    A burst has at least ``min_count`` uses and more than the trailing mean
    plus ``deviations`` standard deviations; hours without the tag count as
    zero. The comparison is made in whole numbers, multiplied out by
    ``hours``, so an exact tie is never a burst by rounding.
    """
    before = Window.partitionBy("hashtag").orderBy(F.unix_seconds("window_start")).rangeBetween(-3600 * hours, -3600)
    whole = "decimal(19,0)"
    count = F.col("count").cast(whole)
    zero = F.lit(0).cast("decimal(38,0)")
    h = hourly.select(
        "window_start", "hashtag", "count",
        F.coalesce(F.sum(count).over(before), zero).cast(whole).alias("total"),
        F.coalesce(F.sum(count * count).over(before), zero).alias("squares"),
    )
    excess = (count * hours - F.col("total")).cast(whole)
    spread = F.col("squares") * hours - F.col("total") * F.col("total")
    return h.where((F.col("count") >= min_count) & (excess > 0) & (excess * excess > spread * deviations**2)).select(
        "window_start",
        "hashtag",
        "count",
        (F.col("total").cast("double") / hours).alias("trailing_mean"),
        (F.sqrt(spread.cast("double")) / hours).alias("trailing_stddev"),
    )


def top_hashtags_per_hour(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent tags of each hour, ties sharing a rank (so possibly more than k)."""
    by_count = Window.partitionBy("window_start").orderBy(F.col("count").desc())
    return (
        hourly.select("window_start", "hashtag", "count", F.rank().over(by_count).alias("rank"))
        .where(F.col("rank") <= k)
    )


def status_hourly_hashtag_counts(statuses: DataFrame) -> DataFrame:
    """Entity occurrences per hour of creation, straight from raw statuses, no keyword filter."""
    occ = statuses.where(F.col("created_at").isNotNull()).select(
        F.unix_millis("created_at").alias("dt"), F.explode("hashtag_entities.text").alias("hashtag")
    )
    return windowed_counts(occ.where(F.col("hashtag").isNotNull()), HOUR_MS)


def record_hourly_counts(records: DataFrame) -> DataFrame:
    """Hourly counts over projected records (``dt, hashtags``), e.g. what ingest would publish."""
    occ = records.select("dt", F.explode("hashtags").alias("hashtag"))
    return windowed_counts(occ, HOUR_MS)
