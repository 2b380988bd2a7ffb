"""Lateness analysis of the streaming count over an archived input topic.

The count job reads the topic in arrival order. When each micro-batch holds
one arrival hour, its watermark is the largest occurrence event time of all
earlier batches minus the allowed delay, and an occurrence is dropped when
its window ends at or before that watermark. These functions compute, in
one batch pass over the archive, what that job keeps, drops, and publishes:
they audit a live run and size the lateness allowance.

Watermarks come from one aggregate per arrival hour and event hour. It is the
only input of the running-maximum window, and its size follows the archive's
span in hours, not its volume. The reports per batch need nothing else, so
they decode the topic once; whatever lists tags or single occurrences gets
the watermarks by a broadcast and decodes it a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashtide.checkpoints import stored
from hashtide.functions.columns import hour_start, to_event_time
from hashtide.operators.counts import occurrences
from hashtide.operators.messages import with_decoded
from hashtide.schemas import HOUR_MS

DELAY_MS = 90 * 60 * 1000


def _event_hour(dt: Column) -> Column:
    return dt - F.pmod(dt, F.lit(HOUR_MS))


def _kept() -> Column:
    return F.col("watermark_ms").isNull() | (F.col("start_ms") + F.lit(HOUR_MS) > F.col("watermark_ms"))


def judged_hours(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Occurrences ``n`` per (batch, event hour), with the batch's watermark and whether they are kept.

    Batches are arrival hours with messages, numbered from 0. Messages without
    an occurrence count under a null event hour, so every batch has a row.
    """
    counted = to_event_time("rec.dt").isNotNull() & (F.size("rec.hashtags") > 0)
    rows = with_decoded(envelopes, ("dt", "hashtags")).select(
        hour_start("timestamp").alias("batch_start"),
        F.when(counted, F.col("rec.dt")).alias("dt"),
        F.when(counted, F.size("rec.hashtags")).otherwise(0).alias("n"),
    )
    hours = rows.groupBy("batch_start", _event_hour(F.col("dt")).alias("start_ms")).agg(F.sum("n").alias("n"), F.max("dt").alias("max_ms"))
    earlier = Window.orderBy("batch").rangeBetween(Window.unboundedPreceding, -1)
    return (
        hours.withColumn("batch", F.dense_rank().over(Window.orderBy("batch_start")).cast("bigint") - 1)
        .withColumn("watermark_ms", F.max("max_ms").over(earlier) - F.lit(delay_ms))
        .withColumn("kept", _kept())
    )


def watermarks(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Per batch: ``watermark_ms`` in effect (null before any occurrence) and ``max_ms`` seen in it."""
    return judged_hours(envelopes, delay_ms).groupBy("batch", "batch_start").agg(
        F.max("watermark_ms").alias("watermark_ms"), F.max("max_ms").alias("max_ms")
    )


def judged_occurrences(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Every occurrence with its batch, event hour, watermark and whether it is kept."""
    # One row per hour in which the broker received something: a century of them is a few megabytes.
    marks = F.broadcast(watermarks(envelopes, delay_ms).select("batch", "batch_start", "watermark_ms"))
    occ = occurrences(envelopes, "partition", "offset", "timestamp").where(to_event_time("dt").isNotNull())
    placed = occ.withColumns({"batch_start": hour_start("timestamp"), "start_ms": _event_hour(F.col("dt"))})
    return placed.join(marks, "batch_start").withColumn("kept", _kept())


def judged_groups(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Occurrences ``n`` per (batch, event hour, hashtag), their largest event time and whether they are kept."""
    return judged_occurrences(envelopes, delay_ms).groupBy("batch", "start_ms", "hashtag", "kept").agg(
        F.count(F.lit(1)).alias("n"), F.max("dt").alias("max_ms")
    )


def watermark_trace(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Per batch: the watermark in effect and the largest occurrence event time in it."""
    return watermarks(envelopes, delay_ms).select(
        "batch", "batch_start", to_event_time("watermark_ms").alias("watermark"), to_event_time("max_ms").alias("max_event_time")
    )


def late_arrival_report(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Per batch: occurrences kept and dropped as late (zeros for batches without any)."""
    counted = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")
    return judged_hours(envelopes, delay_ms).groupBy("batch", "batch_start").agg(
        counted(F.col("kept")).alias("kept"), counted(~F.col("kept")).alias("dropped")
    )


def watermark_late_data(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """The occurrences dropped as late, with their batch and the watermark that dropped them."""
    return judged_occurrences(envelopes, delay_ms).where(~F.col("kept")).select(
        "batch", "partition", "offset", to_event_time("dt").alias("event_time"), "hashtag",
        to_event_time("start_ms").alias("window_start"), to_event_time("watermark_ms").alias("watermark"),
    )


def expected_changelog(envelopes: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Rows an update-mode count emits: per batch, the new total of each group it touched."""
    running = Window.partitionBy("start_ms", "hashtag").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return judged_groups(envelopes, delay_ms).where(F.col("kept")).select(
        "batch", to_event_time("start_ms").alias("window_start"), to_event_time(F.col("start_ms") + F.lit(HOUR_MS)).alias("window_end"),
        "hashtag", F.sum("n").over(running).alias("count"),
    )


def expected_final_counts(envelopes: DataFrame, delay_ms: int = DELAY_MS, closed_only: bool = False) -> DataFrame:
    """Kept occurrences per window and tag over the whole replay (the last published totals).

    With ``closed_only`` only windows the final watermark has closed are
    returned, as an append-mode count emits them.
    """
    judged = judged_groups(envelopes, delay_ms)
    kept = judged.where(F.col("kept")).groupBy("start_ms", "hashtag").agg(F.sum("n").alias("count"))
    if closed_only:
        final_mark = judged.agg(F.max("max_ms").alias("m"))
        kept = kept.where(F.col("start_ms") + F.lit(HOUR_MS) <= final_mark.scalar() - F.lit(delay_ms))
    return kept.select(
        to_event_time("start_ms").alias("window_start"), to_event_time(F.col("start_ms") + F.lit(HOUR_MS)).alias("window_end"),
        "hashtag", "count",
    )


ALLOWANCES = (0, 30, 90, 180, 480, 1440, 4320)


def lateness_allowance_report(envelopes: DataFrame, delays: Sequence[int] = ALLOWANCES) -> DataFrame:
    """What each allowed delay (in minutes) would cost: occurrences dropped, and totals held open at once.

    A window closes with the first batch that has seen an event ``delay`` or
    more after the window's end. Occurrences in later batches are dropped, and a total is
    open from its first occurrence until then. So one pass over the topic
    serves all delays: the rest works on counts per arrival hour and event hour.
    """
    spark = envelopes.sparkSession
    occ = occurrences(envelopes, "timestamp").where(to_event_time("dt").isNotNull())
    groups = occ.groupBy(hour_start("timestamp").alias("batch_start"), _event_hour(F.col("dt")).alias("start_ms"), "hashtag")
    groups = stored(groups.agg(F.count(F.lit(1)).alias("n"), F.max("dt").alias("max_ms")), "arrival-groups")
    by_time = Window.orderBy("batch_start")
    batches = groups.groupBy("batch_start").agg(F.max("max_ms").alias("max_ms")).select(
        "batch_start", (F.row_number().over(by_time) - 1).alias("batch"), F.max("max_ms").over(by_time).alias("newest_ms")
    )
    batches = stored(batches, "arrival-hours")
    placed = groups.join(F.broadcast(batches), "batch_start")  # one row per arrival hour
    arrived = stored(placed.groupBy("start_ms", "batch").agg(F.sum("n").alias("n")), "arrivals")
    opened = placed.groupBy("start_ms", "hashtag").agg(F.min("batch").alias("batch")).groupBy("start_ms", "batch").agg(F.count(F.lit(1)).alias("totals"))

    minutes = spark.createDataFrame([(int(d),) for d in delays], "delay_minutes bigint")
    limits = arrived.select("start_ms").distinct().select("start_ms", F.explode(F.array(*[F.lit(int(d)).cast("bigint") for d in delays])).alias("delay_minutes"))
    limits = limits.withColumn("at", F.col("start_ms") + HOUR_MS + F.col("delay_minutes") * 60_000)
    marks = limits.unionByName(batches.select(F.col("newest_ms").alias("at"), F.lit(True).alias("is_batch")), allowMissingColumns=True)
    before = F.count("is_batch").over(Window.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    closing = stored(marks.withColumn("closes", before).where("is_batch is null").select("delay_minutes", "start_ms", "closes"), "closing-batches")

    late = F.coalesce(F.sum(F.when(F.col("batch") > F.col("closes"), F.col("n"))), F.lit(0))
    dropped = arrived.join(closing, "start_ms").groupBy("delay_minutes").agg(late.alias("dropped"), F.sum("n").alias("n"))
    held = opened.join(closing, "start_ms").where(F.col("batch") < F.col("closes"))
    changes = held.select("delay_minutes", F.inline(F.array(
        F.struct(F.col("batch").cast("bigint").alias("batch"), F.col("totals").alias("change")), F.struct(F.col("closes").alias("batch"), (-F.col("totals")).alias("change"))
    )))
    changes = changes.groupBy("delay_minutes", "batch").agg(F.sum("change").alias("change"))
    open_ = F.sum("change").over(Window.partitionBy("delay_minutes").orderBy("batch"))
    most = changes.withColumn("open", open_).groupBy("delay_minutes").agg(F.max("open").alias("open_totals"))
    zero = F.lit(0).cast("bigint")
    return minutes.join(dropped, "delay_minutes", "left").join(most, "delay_minutes", "left").select(
        "delay_minutes", F.coalesce("dropped", zero).alias("dropped"), (F.col("dropped") / F.col("n")).alias("dropped_share"),
        F.coalesce("open_totals", zero).alias("open_totals"),
    )
