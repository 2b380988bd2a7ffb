"""Author activity sessions: runs of posts with gaps under a threshold.

A hot author can hold a large share of all posts, so sessions are not found
with a window over posts. Posts are first summed per author and time slice. A
slice is no longer than the gap that ends a session, so it lies within one
session, and sessions are runs of slices on the much smaller summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.functions.columns import to_event_time
from hashtide.operators.messages import decoded_records

SESSION_GAP_MS = 30 * 60 * 1000
# Width of the time slices that split one author's events across tasks.
SLICE_MS = 15 * 60 * 1000


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """Sessions of ``(author, t_ms)`` events: ``author, start_ms, end_ms, records``.

    An event joins the current session when it follows the previous event
    by less than ``gap_ms``; ``end_ms`` is the last event plus ``gap_ms``.
    """
    if slice_ms > gap_ms:
        raise ValueError("a slice must not be longer than the gap between sessions")
    slices = events.groupBy("author", F.floor(F.col("t_ms") / slice_ms).alias("slice")).agg(
        F.min("t_ms").alias("first_ms"), F.max("t_ms").alias("last_ms"), F.count(F.lit(1)).alias("n")
    )
    by_time = Window.partitionBy("author").orderBy("slice")
    gap = F.col("first_ms") - F.lag("last_ms").over(by_time)
    slices = slices.withColumn("starts", F.coalesce((gap >= gap_ms).cast("int"), F.lit(1)))
    slices = slices.withColumn("session_no", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return slices.groupBy("author", "session_no").agg(
        F.min("first_ms").alias("start_ms"), (F.max("last_ms") + F.lit(gap_ms)).alias("end_ms"), F.sum("n").alias("records")
    )


def author_sessions(envelopes: DataFrame, gap_ms: int = SESSION_GAP_MS, slice_ms: int = SLICE_MS) -> DataFrame:
    """Sessions of each non-null author over decodable messages, by event time.

    Records whose ``dt`` is no valid instant (outside years 1-9999) are left out.
    """
    valid = F.col("author").isNotNull() & to_event_time("dt").isNotNull()
    events = decoded_records(envelopes, fields=("dt",)).where(valid).select("author", F.col("dt").alias("t_ms"))
    s = sessionize(events, gap_ms, slice_ms)
    return s.select(
        "author",
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis("end_ms").alias("session_end"),
        "records",
    )
