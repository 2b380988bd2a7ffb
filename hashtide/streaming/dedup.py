"""Drop repeated deliveries of a status from the landed stream.

A delivery is dropped when it arrives no more than ``REPEAT_WINDOW_US`` after
the last kept one of its id, and kept otherwise; exact copies arriving
together keep one. Ids are dealt over a fixed number of buckets. The state of
a bucket holds the ids kept lately with their arrival, so a micro-batch calls
Python once per bucket, however many ids it has. An id leaves the state once
the watermark passes its last kept arrival by ``STATE_TTL_MS``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hashtide.streaming._conf import query_conf

# Workers may not have this package on their path; ship the state function by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEDUP_WATERMARK = "6 hours"
REPEAT_WINDOW_US = 5 * 3600 * 1_000_000
STATE_TTL_MS = 7 * 3600 * 1000
# Part of the state's key: a checkpoint goes on only with the number it began with.
BUCKETS = 128

COLUMNS = "id long, received_at timestamp, created_at timestamp, text string"
# Ids in rising order and, beside each, when it was last kept: both as packed 64-bit integers.
STATE_SCHEMA = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("kept_us", T.BinaryType())])


def _first_deliveries(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["id", "arrival_us"], kind="stable")
    arrival = rows["arrival_us"].to_numpy(np.int64)
    known, kept_us = (np.frombuffer(part, np.int64) for part in state.get) if state.exists else (np.empty(0, np.int64),) * 2
    ids = np.union1d(known, rows["id"].to_numpy(np.int64))
    at = np.searchsorted(ids, rows["id"].to_numpy(np.int64))
    last, seen = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    last[np.searchsorted(ids, known)], seen[np.searchsorted(ids, known)] = kept_us, True
    keep = np.zeros(len(rows), bool)
    left = np.arange(len(rows))
    # Each turn keeps the next delivery of every id that has one, then passes over its repeats.
    while len(left := left[~seen[at[left]] | (arrival[left] - last[at[left]] > REPEAT_WINDOW_US)]):
        _, first = np.unique(at[left], return_index=True)
        first = left[first]
        keep[first], seen[at[first]], last[at[first]] = True, True, arrival[first]
    recent = last // 1000 + STATE_TTL_MS > state.getCurrentWatermarkMs()
    state.update((ids[recent].tobytes(), last[recent].tobytes()))
    state.setTimeoutTimestamp(int(last.max() // 1000) + STATE_TTL_MS)
    if keep.any():
        yield rows.loc[keep, ["bucket", "id", "received_at", "created_at", "text"]]


def dedup_stream(statuses: DataFrame, watermark: str = DEDUP_WATERMARK) -> DataFrame:
    """First delivery of each status id, and any later one arriving more than five hours after it.

    Arrival is compared as epoch microseconds, independent of the session
    time zone.
    """
    # Statuses without an id are deliveries of one status; they have a bucket to themselves, since pandas has no null among whole numbers.
    bucket = F.when(F.col("id").isNull(), -1).otherwise(F.pmod(F.xxhash64("id"), F.lit(BUCKETS)))
    first = (
        statuses.withWatermark("received_at", watermark)
        .select(
            bucket.alias("bucket"), F.coalesce("id", F.lit(0)).alias("id"), "received_at", "created_at", "text",
            F.unix_micros("received_at").alias("arrival_us"),
        )
        .groupBy("bucket")
        .applyInPandasWithState(_first_deliveries, f"bucket long, {COLUMNS}", STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )
    return first.select(F.when(F.col("bucket") >= 0, F.col("id")).alias("id"), "received_at", "created_at", "text")


def start_dedup_job(
    statuses: DataFrame,
    output_path: str,
    checkpoint_path: str,
    *,
    watermark: str = DEDUP_WATERMARK,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the deduplicated stream to a parquet folder (exactly once through the file sink log).

    ``state_partitions`` fixes the number of state store partitions, which is
    kept in the checkpoint; without it the session's shuffle setting counts.
    """
    writer = (
        dedup_stream(statuses, watermark)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
    )
    with query_conf(statuses.sparkSession, {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}):
        return writer.start()
