"""Jobs that write archived tables anew: erasure of authors, and migration of a topic.

They never change their input. All tables of a run are written aside and appear
under ``output`` by one rename, so a run that was stopped is simply repeated, and
a finished one is left as it is. Switch readers to the new tables, then let the
storage's own retention remove the old ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.operators.erasure import erasure_corrections, messages_without, statuses_without
from hashtide.operators.migration import migrated
from hashtide.schemas import DEFAULT_SCHEMA_ID
from hashtide.sources.tables import broker_topic, read_envelopes
from hashtide.streaming.sinks import broker_sink, path_exists, publish_folder


def _rewrite(spark: SparkSession, output: str, write: Callable[[str], None]) -> None:
    """Run ``write`` on a folder that then becomes ``output``, unless an earlier run has finished."""
    output = output.rstrip("/")
    if path_exists(spark, f"{output}/_finished"):
        return
    if path_exists(spark, output):
        raise FileExistsError(f"{output} exists and does not come from this job")
    staged = f"{output}-staged-{uuid.uuid4().hex}"
    write(staged)
    hadoop = spark._jvm.org.apache.hadoop.fs
    mark = hadoop.Path(f"{staged}/_finished")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()
    publish_folder(spark, staged, output)


def erase_authors(spark: SparkSession, statuses_path: str, topic_path: str, authors: Iterable[str], output: str, totals: str | None = None) -> None:
    """Write ``output/statuses`` and ``output/topic`` without these authors, and ``output/corrections``.

    The corrections are count messages. With ``totals``, a broker's topic as
    ``kafka://servers/topic``, they are also sent there before the tables appear.
    """
    names, broker = list(authors), broker_topic(totals) if totals else None
    if totals and not broker:
        raise ValueError(f"{totals!r} is not a broker's topic")

    def write(folder: str) -> None:
        topic = spark.read.parquet(topic_path)
        statuses_without(spark.read.parquet(statuses_path), names).write.parquet(f"{folder}/statuses")
        messages_without(topic, names).write.parquet(f"{folder}/topic")
        erasure_corrections(topic, names).write.parquet(f"{folder}/corrections")
        if broker:
            broker_sink(broker)(read_corrections(spark, folder), 0)

    _rewrite(spark, output, write)


def read_corrections(spark: SparkSession, output: str) -> DataFrame:
    schema = "window_start timestamp, window_end timestamp, hashtag string, erased bigint, count bigint, key string, value string"
    return spark.read.schema(schema).parquet(f"{output.rstrip('/')}/corrections")


def migrate_topic(spark: SparkSession, topic_path: str, output: str, partitions: int, schema_id: int = DEFAULT_SCHEMA_ID) -> None:
    """Write the new topic to ``output/topic``, by partition, and undecodable messages to ``output/undecodable``."""

    def write(folder: str) -> None:
        messages, undecodable = migrated(read_envelopes(spark, topic_path), partitions, schema_id)
        name = output.rstrip("/").rpartition("/")[2]
        messages = messages.withColumn("topic", F.lit(name)).sortWithinPartitions("partition", "offset")
        messages.write.partitionBy("partition").parquet(f"{folder}/topic")
        undecodable.write.parquet(f"{folder}/undecodable")

    _rewrite(spark, output, write)


def read_migrated(spark: SparkSession, output: str) -> DataFrame:
    """The new topic with the old place of each message."""
    schema = (
        "old_topic string, old_partition int, old_offset bigint, timestamp timestamp, timestamp_type int, "
        "key binary, value binary, offset bigint, topic string, partition int"
    )
    return spark.read.schema(schema).parquet(f"{output.rstrip('/')}/topic")
