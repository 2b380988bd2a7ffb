"""Readers for landed statuses, archived topics and keyword tables.

Every reader passes an explicit schema, so nothing is inferred and a stream
and a table of the same folder have the same columns. For parquet the
narrow schemas prune unused columns and nested fields at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.functions.columns import hashtag_texts
from hashtide.schemas import ENVELOPE_SCHEMA, STATUS_SCHEMA, TRACK_TERM_SCHEMA


def _reader(spark: SparkSession, stream: bool, schema, fmt: str, options: dict | None):
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    return reader


def read_statuses(
    spark: SparkSession, path: str, *, stream: bool = False, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Raw statuses with the nested fields the jobs read (see ``STATUS_SCHEMA``).

    In stream mode each new file is a new input; pass ``maxFilesPerTrigger``
    in ``options`` to bound a micro-batch.
    """
    return _reader(spark, stream, STATUS_SCHEMA, fmt, options).load(path)


def status_source(
    spark: SparkSession, path: str, *, stream: bool = False, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Landed statuses flattened to ``id, created_at, text, user_name, hashtag_texts, received_at``.

    Values are unchanged: a null user gives a null name, a null entity list
    stays null and null entity texts stay null elements.
    """
    raw = read_statuses(spark, path, stream=stream, fmt=fmt, options=options)
    return raw.select(
        "id",
        "created_at",
        "text",
        F.col("user").getField("name").alias("user_name"),
        hashtag_texts("hashtag_entities").alias("hashtag_texts"),
        "received_at",
    )


def read_envelopes(
    spark: SparkSession, path: str, *, stream: bool = False, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """An archived topic with the envelope columns of a Kafka source."""
    return _reader(spark, stream, ENVELOPE_SCHEMA, fmt, options).load(path)


def topic_source(
    spark: SparkSession, path: str, *, stream: bool = True, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Subscribe to an archived topic folder; rows and bytes pass unchanged."""
    return read_envelopes(spark, path, stream=stream, fmt=fmt, options=options)


BROKER_PREFIX = "kafka://"


def broker_topic(location: str) -> dict[str, str] | None:
    """Servers and topic of ``kafka://server:port[,server:port]/topic``; None for a folder."""
    if not location.startswith(BROKER_PREFIX):
        return None
    servers, _, topic = location.removeprefix(BROKER_PREFIX).partition("/")
    if not servers or not topic:
        raise ValueError(f"{location!r} does not name servers and a topic")
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def kafka_topic(spark: SparkSession, servers: str, topic: str, *, stream: bool = True, options: dict | None = None) -> DataFrame:
    """Subscribe to a live Kafka topic from its start, renamed to the envelope columns.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    settings = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"} | (options or {})
    return reader.format("kafka").options(**settings).load().select(
        "key", "value", "topic", "partition", "offset", "timestamp", F.col("timestampType").alias("timestamp_type")
    )


def open_topic(spark: SparkSession, location: str, options: dict | None = None) -> DataFrame:
    """Stream a topic: a folder of envelopes, or a broker's topic (``kafka://servers/topic``)."""
    broker = broker_topic(location)
    if broker:
        return kafka_topic(spark, broker["kafka.bootstrap.servers"], broker["topic"], options=options)
    return read_envelopes(spark, location, stream=True, options=options)


def read_count_messages(
    spark: SparkSession, path: str, *, stream: bool = False, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Archived count messages (same envelope columns as the input topic)."""
    return read_envelopes(spark, path, stream=stream, fmt=fmt, options=options)


def read_track_terms(spark: SparkSession, path: str, *, fmt: str = "parquet") -> DataFrame:
    """The keyword table: term id, list name, term, active flag, time added."""
    return spark.read.format(fmt).schema(TRACK_TERM_SCHEMA).load(path)
