"""Archive a topic as a table of typed posts by day, undecodable messages set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashtide.functions.columns import day_start
from hashtide.operators.messages import split_quarantine, with_decoded
from hashtide.streaming.sinks import batch_folder, path_exists, read_small_json, write_small_json

POSITION = ["topic", "partition", "offset"]

ARCHIVE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, author string, "
    "dt bigint, id bigint, text string, hashtags array<string>, batch bigint, day date"
)
QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, error string, batch bigint"


class ArchiveBatch:
    """``foreachBatch`` body of the archive stream: each message position is written once, whenever its copies come.

    Beside each batch stand the largest offsets archived so far, one per topic
    partition. Messages beyond them are new. Only where a batch goes back
    behind them are its positions compared with the archived ones of the same
    days, since a copy keeps the broker's timestamp.
    """

    def __init__(self, archive_path: str, quarantine_path: str):
        self.archive_path, self.quarantine_path = archive_path, quarantine_path

    def _ends_file(self, batch_id: int) -> str:
        return f"{self.archive_path.rstrip('/')}/_ends/batch-{batch_id:012d}.json"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            ranges = batch.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset"), F.count("error")).collect()
            ends = {(r["topic"], r["partition"]): r["end"] for r in read_small_json(spark, self._ends_file(batch_id - 1))}
            fresh = batch.dropDuplicates(POSITION)
            if any(low <= ends.get((topic, partition), low - 1) for topic, partition, low, _, _ in ranges):
                fresh = fresh.join(self._archived(batch, batch_id), POSITION, "left_anti")
            posts, undecodable = split_quarantine(fresh)
            posts = posts.withColumn("day", day_start("timestamp"))
            posts.write.mode("overwrite").partitionBy("day").parquet(batch_folder(self.archive_path, batch_id))
            if any(errors for *_, errors in ranges):
                undecodable.write.mode("overwrite").parquet(batch_folder(self.quarantine_path, batch_id))
            for topic, partition, _, high, _ in ranges:
                ends[topic, partition] = max(high, ends.get((topic, partition), high))
            write_small_json(spark, self._ends_file(batch_id), [{"topic": t, "partition": p, "end": e} for (t, p), e in ends.items()])
        finally:
            batch.unpersist()

    def _archived(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Positions that earlier batches archived or set aside on the days of this one."""
        spark, earlier = batch.sparkSession, F.col("batch") < batch_id
        days = [r["day"] for r in batch.select(day_start("timestamp").alias("day")).distinct().collect()]
        kept = spark.read.schema(ARCHIVE_SCHEMA).parquet(self.archive_path).where(earlier & F.col("day").isin(days)).select(POSITION)
        if not path_exists(spark, self.quarantine_path):
            return kept
        bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path)
        return kept.unionByName(bad.where(earlier & day_start("timestamp").isin(days)).select(POSITION))


def start_archive_job(
    envelopes: DataFrame,
    archive_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the archive stream: typed posts to ``archive_path`` by day, the rest to ``quarantine_path``.

    Each batch has a folder of its own with its days inside, which a replay
    after a failure replaces, so nothing is lost or repeated. The stream holds no state.
    """
    return (
        with_decoded(envelopes)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(ArchiveBatch(archive_path, quarantine_path))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archived posts, ``day`` first; filters on ``day`` read only those days."""
    posts = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
    return posts.select("day", *[c for c in posts.columns if c not in ("day", "batch")])
