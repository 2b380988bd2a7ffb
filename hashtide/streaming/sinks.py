"""Sinks: keyed topic folders, fan-out to several sinks, published counts."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Partitions of the input topic; equal keys always share one.
DEFAULT_TOPIC_PARTITIONS = 4


def key_partition(key: str = "key", partitions: int = DEFAULT_TOPIC_PARTITIONS):
    """Topic partition of a message key: a hash of its bytes modulo the partition count."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int")


def write_keyed_topic(envelopes: DataFrame, path: str, partitions: int = DEFAULT_TOPIC_PARTITIONS, mode: str = "append") -> None:
    """Write ``key, value`` rows into ``path/partition=<p>/`` with equal keys in one partition.

    No shuffle: every task writes its rows straight into the partition
    folders of their keys, so a hot key adds files, not a straggler task.
    """
    (
        envelopes.select("key", "value", key_partition("key", partitions).alias("partition"))
        .write.mode(mode)
        .partitionBy("partition")
        .parquet(path)
    )


def read_keyed_topic(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by ``write_keyed_topic``, with their partition number."""
    schema = T.StructType(
        [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("partition", T.IntegerType())]
    )
    return spark.read.schema(schema).parquet(path)


Sink = Callable[[DataFrame, int], None]


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def folder_sink(root: str) -> Sink:
    """Write each batch to ``root/batch=<id>``, replacing what a failed attempt left there."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(root, batch_id))

    return sink


def broker_sink(target: dict[str, str]) -> Sink:
    """Send ``key, value`` rows to a broker's topic. A replayed batch is sent again.

    Needs the Spark Kafka connector on the classpath.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("key", "value").write.format("kafka").options(**target).save()

    return sink


def envelope_folder_sink(root: str, partitions: int = DEFAULT_TOPIC_PARTITIONS) -> Sink:
    """Write a batch's envelopes to ``root/batch=<id>/partition=<p>``, equal keys in one partition.

    The folder is written aside and appears by one rename, so a stream that
    reads the topic sees a batch whole or not at all. A batch that is there
    already is left as it is: a replay gives readers nothing twice. Each
    message gets the topic's name and an offset, larger in later batches.
    """
    name = root.rstrip("/").rpartition("/")[2]
    row = F.monotonically_increasing_id() % (1 << 33)

    def sink(batch: DataFrame, batch_id: int) -> None:
        staged = f"{root.rstrip('/')}/_staged/{batch_id}-{uuid.uuid4().hex}"
        # 20 bits for the batch, 16 for the task and 27 for the row.
        offset = F.lit(batch_id << 43) + F.spark_partition_id().cast("long") * (1 << 27) + row
        placed = batch.withColumns({"topic": F.lit(name), "offset": offset, "partition": key_partition("key", partitions)})
        placed.write.partitionBy("partition").parquet(staged)
        publish_folder(batch.sparkSession, staged, batch_folder(root, batch_id))

    return sink


def publish_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Rename the folder this batch has just written, or drop it if an earlier run published the batch."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, dest = hadoop.Path(staged), hadoop.Path(target)
    fs = source.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(dest):
        fs.delete(source, True)
    elif not fs.rename(source, dest):
        raise OSError(f"could not publish {target}")


def write_small_json(spark: SparkSession, path: str, records: list[dict]) -> None:
    """Write a few driver-side records as one JSON-lines file, replacing it if present.

    For per-batch bookkeeping (counts, failures) a direct file write through
    the cluster's file system avoids starting a Spark job for a few bytes.
    """
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray("".join(json.dumps(r) + "\n" for r in records).encode("utf-8")))
    finally:
        out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def read_small_json(spark: SparkSession, path: str) -> list[dict]:
    """Records of a file that ``write_small_json`` wrote; none if there is no such file."""
    if not path_exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    source = target.getFileSystem(spark._jsc.hadoopConfiguration()).open(target)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
    return [json.loads(line) for line in text.splitlines()]


class FanOut:
    """A ``foreachBatch`` function handing each micro-batch to several sinks in order.

    The batch is persisted once (unless the caller already did) and offered
    to every sink. A sink that
    raises is logged and recorded as ``(sink, batch_id, error)``; the
    remaining sinks still receive the batch, and the stream keeps running
    unless ``fail_fast`` is set. With ``failure_log`` the failures of each
    batch are also written to that folder (JSON lines), so they survive a
    driver restart and ``catch_up`` can hand a sink what it missed.
    """

    def __init__(
        self, sinks: Sequence[tuple[str, Sink]], failure_log: str | None = None, fail_fast: bool = False, persist: bool = True
    ):
        self.sinks = list(sinks)
        self.persist = persist
        self.failure_log = failure_log
        self.fail_fast = fail_fast
        self.failures: list[tuple[str, int, str]] = []
        self.started = False

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.persist:
            batch.persist()
        try:
            failed = []
            for name, sink in self.sinks:
                try:
                    sink(batch, batch_id)
                except Exception as exc:  # a failing sink must not stop the others
                    log.warning("sink %s failed on batch %d: %s", name, batch_id, exc)
                    failed.append((name, batch_id, str(exc)))
            self.failures.extend(failed)
            # The first batch of a run may be a replay, whose earlier failures no longer hold.
            if self.failure_log and (failed or not self.started):
                records = [{"sink": n, "batch_id": b, "error": e} for n, b, e in failed]
                write_small_json(batch.sparkSession, f"{self.failure_log.rstrip('/')}/batch-{batch_id:012d}.json", records)
            self.started = True
            if failed and self.fail_fast:
                raise RuntimeError(f"sinks failed on batch {batch_id}: {[f[0] for f in failed]}")
        finally:
            if self.persist:
                batch.unpersist()


DELIVERY_SCHEMA = "sink string, batch_id long, error string"
TOPIC_SCHEMA = "id bigint, received_at timestamp, timestamp timestamp, key binary, value binary"


def deliveries(spark: SparkSession, failure_log: str) -> DataFrame:
    """``(sink, batch_id, error)`` of refused batches; a row without an error tells that the sink has got the batch since."""
    return spark.read.schema(DELIVERY_SCHEMA).json(failure_log)


def missed_batches(spark: SparkSession, failure_log: str, name: str) -> list[int]:
    """Batches that the sink refused and has not got since, in order."""
    per_batch = deliveries(spark, failure_log).where(F.col("sink") == name).groupBy("batch_id")
    open_ = per_batch.agg(F.bool_and(F.col("error").isNotNull()).alias("missed")).where("missed")
    return sorted(r["batch_id"] for r in open_.collect())


def catch_up(spark: SparkSession, name: str, sink: Sink, topic_path: str, failure_log: str) -> list[int]:
    """Hand a sink the batches it missed, oldest first, and return their numbers.

    The envelopes come from the topic folder that ingest wrote. Each delivery
    is noted in the failure log before the next, so a second run delivers
    nothing, and a run that was stopped goes on where it ended. Only the batch
    under way at that moment is handed over again, with the same number.
    """
    done = missed_batches(spark, failure_log, name)
    for batch_id in done:
        sink(spark.read.schema(TOPIC_SCHEMA).parquet(batch_folder(topic_path, batch_id)), batch_id)
        note = f"{failure_log.rstrip('/')}/batch-{batch_id:012d}-{uuid.uuid4().hex}.json"
        write_small_json(spark, note, [{"sink": name, "batch_id": batch_id, "error": None}])
    return done


def counted_write(metrics_path: str, write: Sink, name: str = "published") -> Sink:
    """Wrap a sink so the rows it writes per batch are counted during the write itself.

    The count is an observed metric of the write job, so no extra pass over
    the batch is made; ``(batch_id, published)`` lands in
    ``metrics_path/batch=<id>``, overwritten on replay.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(name)
        write(batch.observe(obs, F.count(F.lit(1)).alias("n")), batch_id)
        n = int(obs.get.get("n", 0))
        write_small_json(
            batch.sparkSession, f"{metrics_path.rstrip('/')}/batch-{batch_id:012d}.json", [{"batch_id": batch_id, "published": n}]
        )

    return sink


def published_totals(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Per batch: envelopes published and the running total (batches numbered from 0).

    One row per batch, so the running sum's single ordered window holds
    only as many rows as there were micro-batches.
    """
    from pyspark.sql import Window

    m = spark.read.schema("batch_id long, published long").json(metrics_path)
    order = Window.orderBy("batch_id")
    return m.select(
        (F.row_number().over(order) - 1).cast("bigint").alias("batch"),
        "published",
        F.sum("published").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
    )
