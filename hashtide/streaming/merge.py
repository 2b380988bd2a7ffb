"""Upsert the output changelog into a table keyed by (hashtag, window_start).

Each micro-batch is reduced to its latest message per key and written to a
folder of its own, in one job. The table is the latest row per key over all
folders. A replayed batch replaces its folder and nothing else is ever
rewritten, so a crash at any point loses no stored total. Unusable messages
are skipped and counted per batch in ``rejects_path``. To shorten reads after
a long run, write ``read_target`` to a new folder and start from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hashtide.operators.changelog import arrival_rank, count_message_parse, latest_per_partition, latest_totals
from hashtide.schemas import BAD_JSON, NULL_VALUE
from hashtide.streaming.sinks import batch_folder, path_exists, write_small_json

TARGET_SCHEMA = T.StructType(
    [
        T.StructField("hashtag", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("count", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
    ]
)


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """The merged table: one row per (hashtag, window_start) with the latest total."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], TARGET_SCHEMA)
    return _latest_with_position(spark.read.schema(TARGET_SCHEMA).parquet(path).select(*TARGET_SCHEMA.names))


def _latest_with_position(parsed: DataFrame) -> DataFrame:
    # Same rule as the batch materialization, keeping the position columns for the next merge.
    per_partition = latest_per_partition(parsed)
    rank = arrival_rank()
    return per_partition.groupBy("hashtag", "window_start").agg(
        *[F.max_by(c, rank).alias(c) for c in ("window_end", "count", "offset", "timestamp", "partition")]
    )


def merge_batch(parsed_batch: DataFrame, target_path: str, rejects_path: str | None = None, batch_id: int = 0) -> None:
    """Add one batch of parsed count messages (``count_message_parse`` output) to the target table.

    Unusable messages are counted during the write and reported per batch.
    """
    rejects = Observation("rejects")
    parsed = parsed_batch.observe(
        rejects,
        F.count(F.when(F.col("error") == NULL_VALUE, 1)).alias(NULL_VALUE),
        F.count(F.when(F.col("error") == BAD_JSON, 1)).alias(BAD_JSON),
    )
    latest = _latest_with_position(parsed).select(*TARGET_SCHEMA.names)
    latest.write.mode("overwrite").parquet(batch_folder(target_path, batch_id))
    if rejects_path is not None:
        counts = {k: int(v) for k, v in rejects.get.items()}
        path = f"{rejects_path.rstrip('/')}/batch-{batch_id:012d}.json"
        write_small_json(parsed_batch.sparkSession, path, [{"batch_id": batch_id, **counts}])


def start_merge_job(
    messages: DataFrame,
    target_path: str,
    checkpoint_path: str,
    *,
    rejects_path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream count messages and upsert every micro-batch into ``target_path``.

    Parsing is part of the streaming plan, built once when the query is
    defined rather than in every micro-batch.
    """
    return (
        count_message_parse(messages)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, bid: merge_batch(df, target_path, rejects_path, bid))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def merged_counts(spark: SparkSession, target_path: str) -> DataFrame:
    """The target table in the changelog's column order."""
    return read_target(spark, target_path).select("hashtag", "window_start", "window_end", "count", "offset")


__all__ = ["latest_totals", "merge_batch", "merged_counts", "read_target", "start_merge_job"]
