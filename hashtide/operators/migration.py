"""Lay a topic out anew: another number of partitions, one schema id, each message once, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.checkpoints import stored
from hashtide.functions.codec import encode_frame
from hashtide.operators.messages import with_decoded
from hashtide.schemas import DEFAULT_SCHEMA_ID
from hashtide.streaming.sinks import key_partition

OLD_POSITION = ["old_topic", "old_partition", "old_offset"]
# Old offsets come first, so that the old partitions mix in a new one instead of following each other.
ORDER = ["partition", "old_offset", "old_topic", "old_partition"]


def recoded(envelopes: DataFrame, partitions: int, schema_id: int = DEFAULT_SCHEMA_ID) -> DataFrame:
    """Every message with its new ``partition`` and, if it decodes, its new ``value``; else with its ``error``.

    Equal keys share a partition. Messages without a key are spread by their old position.
    """
    spread = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(partitions)).cast("int")
    value = encode_frame("rec.dt", "rec.id", "rec.text", "rec.hashtags", schema_id)
    return with_decoded(envelopes).select(
        *[F.col(old.removeprefix("old_")).alias(old) for old in OLD_POSITION],
        "timestamp", "timestamp_type", "key",
        F.when(F.col("error").isNull(), value).otherwise(F.col("value")).alias("value"),
        F.when(F.col("key").isNull(), spread).otherwise(key_partition("key", partitions)).alias("partition"),
        "error",
    )


def numbered(messages: DataFrame) -> DataFrame:
    """``messages`` of ``recoded`` once each, with an ``offset`` that counts from 0 in each partition without gaps.

    One shuffle by ranges of the order brings copies together and cuts a
    partition of any size, such as one with a hot key, into many tasks. Each
    task numbers its rows, and the rows before it are added from a table with
    one row per task and partition.
    """
    ranged = messages.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    copy = F.row_number().over(Window.partitionBy(*ORDER).orderBy("timestamp"))
    single = ranged.withColumn("copy", copy).where("copy = 1").drop("copy")
    placed = stored(single.withColumn("slot", F.monotonically_increasing_id()), "ordered-topic")
    tasks = placed.groupBy("partition", F.shiftright("slot", 33).alias("task")).agg(F.min("slot").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("partition", "task", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("start"))
    joined = placed.withColumn("task", F.shiftright("slot", 33)).join(F.broadcast(starts), ["partition", "task"])
    return joined.withColumn("offset", F.col("slot") + F.col("start")).drop("slot", "task", "start")


def migrated(envelopes: DataFrame, partitions: int, schema_id: int = DEFAULT_SCHEMA_ID) -> tuple[DataFrame, DataFrame]:
    """``(messages of the new topic, undecodable messages with their error)``, each message once."""
    every = stored(recoded(envelopes, partitions, schema_id), "recoded-topic")
    undecodable = every.where("error is not null").drop("partition").dropDuplicates(OLD_POSITION)
    return numbered(every.where("error is null").drop("error")), undecodable
