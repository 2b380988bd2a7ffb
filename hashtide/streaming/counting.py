"""The streaming hashtag count: decode, explode, watermark, window, count.

The same transform runs on a table (no watermark effect) or on a stream. In
a stream, counts are stateful: partial counts per task, a shuffle on
(window, hashtag), then a state store merge. State is bounded by the
watermark, about two open windows per active tag.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashtide.functions.columns import count_json, to_event_time
from hashtide.operators.messages import decoded_records
from hashtide.schemas import DAY_MS, WATERMARK_DELAY, WINDOW_DURATION
from hashtide.sources.tables import broker_topic
from hashtide.streaming._conf import query_conf, stream_settings
from hashtide.streaming.sinks import Sink, broker_sink, folder_sink

if TYPE_CHECKING:
    from hashtide.streaming.history import CountedHistory

# Moves year 1 past 1970. Whole weeks, so windows of hours, days or weeks keep their bounds.
EPOCH_SHIFT_MS = 102_738 * 7 * DAY_MS


def hashtag_count_stream(
    envelopes: DataFrame, window: str = WINDOW_DURATION, delay: str = WATERMARK_DELAY, clock_safe: bool = False
) -> DataFrame:
    """Occurrences per (event-time window, hashtag) with a lateness watermark.

    The watermark follows the explode, so untagged and undecodable records
    never move it; a row is dropped when its window end is at or before the
    watermark. Spark's watermark starts at 1970, which would drop older
    events of the first batch, so the count runs on times moved forward by
    ``EPOCH_SHIFT_MS`` and moves the window bounds back.

    One post dated far in the future moves the watermark past every open
    window. With ``clock_safe`` a post moves it no further than the ``timestamp``
    at which its message arrived, and still counts in its own window.
    """
    decodable = to_event_time("dt").isNotNull()
    shifted = F.when(decodable, F.timestamp_millis(F.col("dt") + F.lit(EPOCH_SHIFT_MS)))
    arrived = F.timestamp_micros(F.unix_micros("timestamp") + F.lit(EPOCH_SHIFT_MS * 1000)) if clock_safe else F.lit(None).cast("timestamp")
    occ = decoded_records(envelopes, *(["timestamp"] if clock_safe else []), fields=("dt", "hashtags")).select(
        shifted.alias("event_time"), F.least(shifted, arrived).alias("seen_time"), F.explode("hashtags").alias("hashtag")
    )
    occ = occ.where(F.col("event_time").isNotNull())
    if clock_safe:
        # The windows of one time take over the watermark of the other.
        occ = occ.withWatermark("seen_time", delay).withColumn("window", F.window("event_time", window))
        bucket = F.col("window").alias("window", metadata=occ.schema["seen_time"].metadata)
        grouped = occ.select(bucket, "hashtag").groupBy("window", "hashtag")
    else:
        grouped = occ.withWatermark("event_time", delay).groupBy(F.window("event_time", window), "hashtag")
    return grouped.agg(F.count(F.lit(1)).alias("count")).select(
        _shifted_back("window.start").alias("window_start"),
        _shifted_back("window.end").alias("window_end"),
        "hashtag",
        "count",
    )


def stored_totals(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Running totals held in the state of a stopped count job, read from its checkpoint.

    Windows that have closed since the last batch may still be among them.
    Reading changes nothing in the checkpoint.
    """
    state = spark.read.format("statestore").load(checkpoint_path)
    return state.select(
        _shifted_back("key.window.start").alias("window_start"), _shifted_back("key.window.end").alias("window_end"),
        F.col("key.hashtag").alias("hashtag"), F.col("value.count").alias("count"),
    )


def checkpoint_state_report(stored: DataFrame, published: DataFrame, envelopes: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Stored beside published totals of the windows that are still open after all of ``envelopes``.

    ``stored`` comes from ``stored_totals`` and ``published`` holds the last
    published total per window and hashtag. Both sides are equal after a sound
    restart; a side that lacks a total is null.
    """
    newest = decoded_records(envelopes, fields=("dt", "hashtags")).where(F.size("hashtags") > 0).agg(F.max(to_event_time("dt"))).first()[0]
    open_ = F.col("window_end") > F.lit(newest) - F.expr(f"interval {delay}")
    key = ["window_start", "window_end", "hashtag"]
    side = lambda totals, name: totals.where(open_).select(*key, F.col("count").alias(name))
    return side(stored, "stored").join(side(published, "published"), key, "full_outer")


def _shifted_back(time: str) -> Column:
    return F.timestamp_micros(F.unix_micros(time) - F.lit(EPOCH_SHIFT_MS * 1000))


def count_messages(counts: DataFrame) -> DataFrame:
    """Count rows as messages: key = hashtag, value = JSON total."""
    value = count_json("hashtag", "window_start", "window_end", "count")
    return counts.select(F.col("hashtag").alias("key"), value.alias("value"), "hashtag", "window_start", "window_end", "count")


def count_sink(output: str) -> Sink:
    """Where totals go: a folder, or a broker's topic as ``kafka://servers/topic``."""
    broker = broker_topic(output)
    return broker_sink(broker) if broker else folder_sink(output)


def start_count_job(
    envelopes: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    window: str = WINDOW_DURATION,
    delay: str = WATERMARK_DELAY,
    clock_safe: bool = False,
    history: CountedHistory | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the count query: update-mode totals as count messages.

    ``output_path`` is a folder, which gets one folder per batch, or a
    broker's topic as ``kafka://servers/topic``; messages are totals, so one
    sent twice after a restart does no harm.
    ``clock_safe`` keeps posts dated in the future from closing windows.
    With a ``history``, totals and lateness go on from what it counted.
    ``envelopes`` is a streaming DataFrame of the input topic. The checkpoint
    holds offsets, the watermark and the counts; restarting with the same
    ``checkpoint_path`` resumes where the last committed batch ended.
    """
    counts = hashtag_count_stream(history.newer(envelopes) if history else envelopes, window, delay, clock_safe)
    messages = count_messages(history.continued(counts) if history else counts)
    writer = (
        messages.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(count_sink(output_path))
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with query_conf(envelopes.sparkSession, stream_settings(state_partitions)):
        return writer.start()


def start_append_count(
    envelopes: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    window: str = WINDOW_DURATION,
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append-mode variant: each window's final count once the watermark closes it.

    Batches without input still run when the watermark moves, so the
    windows closed by the last input are emitted too.
    """
    counts = hashtag_count_stream(envelopes, window, delay)
    writer = (
        counts.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(folder_sink(output_path))
        .trigger(**(trigger or {"availableNow": True}))
    )
    with query_conf(envelopes.sparkSession, stream_settings(state_partitions, no_data_batches=True)):
        return writer.start()
