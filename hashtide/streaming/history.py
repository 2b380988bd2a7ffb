"""Start the live count with its history: count the archived topic first, then go on from there.

Messages before the cutover are counted as a table, so none of them is late.
The stream takes the rest. It drops what the history's latest post makes late,
and adds the history's totals to its own in windows that are still open.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtide.checkpoints import stored
from hashtide.functions.columns import to_event_time
from hashtide.operators.counts import occurrences, windowed_counts
from hashtide.schemas import HOUR_MS, WATERMARK_DELAY
from hashtide.streaming.counting import count_messages, count_sink
from hashtide.streaming.sinks import read_small_json, write_small_json

# The history's totals come before those of batch 0.
HISTORY_BATCH = -1


class CountedHistory(NamedTuple):
    """What the stream has to know: where it starts, which windows are closed, and totals of the open ones."""

    cutover: str
    closed_until: int | None  # microseconds since 1970; None if the history has no hashtag
    open_totals: DataFrame

    def newer(self, envelopes: DataFrame) -> DataFrame:
        return envelopes.where(~_before(self.cutover))

    def continued(self, counts: DataFrame) -> DataFrame:
        """The stream's totals, the history's included, without windows that had closed before."""
        if self.closed_until is None:
            return counts
        key = ["window_start", "window_end", "hashtag"]
        live = counts.where(F.unix_micros("window_end") > self.closed_until).join(self.open_totals, key, "left")
        return live.select(*key, (F.col("count") + F.coalesce("before", F.lit(0))).alias("count"))


def _before(cutover: str) -> Column:
    """Whether a message came before the cutover; one without a time did not."""
    return F.coalesce(F.col("timestamp") < F.lit(cutover).cast("timestamp"), F.lit(False))


def count_history(archive: DataFrame, cutover: str, output: str, checkpoint_path: str, delay: str = WATERMARK_DELAY) -> CountedHistory:
    """Publish the hourly totals of all messages before ``cutover``, once per checkpoint.

    ``cutover`` is a time such as ``2026-03-09T00:00:00Z``. A note in the
    checkpoint folder tells a restart that the history is counted. It is written
    last: a run stopped before that counts again and publishes the same totals.
    """
    spark, folder = archive.sparkSession, f"{checkpoint_path.rstrip('/')}/history"
    noted = read_small_json(spark, f"{folder}/counted.json")
    if not noted:
        totals = stored(windowed_counts(occurrences(archive.where(_before(cutover))), HOUR_MS, newest=F.max("dt")), "history-totals")
        watermark = to_event_time(F.max("newest")) - F.expr(f"INTERVAL {delay}")
        closed_until = totals.agg(F.unix_micros(watermark)).first()[0]
        count_sink(output)(count_messages(totals), HISTORY_BATCH)
        open_path = f"{folder}/open-{uuid.uuid4().hex}"
        still_open = totals.where(F.unix_micros("window_end") > F.lit(closed_until))
        still_open.select("window_start", "window_end", "hashtag", F.col("count").alias("before")).write.parquet(open_path)
        noted = [{"cutover": cutover, "closed_until": closed_until, "open": open_path}]
        write_small_json(spark, f"{folder}/counted.json", noted)
    (note,) = noted
    if note["cutover"] != cutover:
        raise ValueError(f"this checkpoint's history ends at {note['cutover']}, not at {cutover}")
    open_totals = spark.read.schema("window_start timestamp, window_end timestamp, hashtag string, before bigint").parquet(note["open"])
    return CountedHistory(cutover, note["closed_until"], open_totals)
