"""Row shapes and default parameters shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Keywords the ingest feed tracks by default.
DEFAULT_KEYWORDS = ("big", "data", "ai", "machine", "learning", "course")

# Author substituted when a status has no user or no user name.
UNKNOWN_AUTHOR = "unknown"

# Schema id written into frame headers unless the caller names another.
DEFAULT_SCHEMA_ID = 1

# Event-time bucketing and lateness tolerance of the count job.
WINDOW_DURATION = "1 hour"
WATERMARK_DELAY = "90 minutes"
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Raw status as landed from the feed: only the fields the jobs use are read,
# so parquet prunes the rest of the nested user and entity structs.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField(
            "hashtag_entities",
            T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
        ),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# One message of a topic, as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# The record carried in a frame body, in wire order.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
    ]
)

# Keyword lists for the feed filter.
TRACK_TERM_SCHEMA = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# Error codes of undecodable messages, in the order they are checked.
NULL_VALUE = "null_value"
SHORT_HEADER = "short_header"
BAD_MAGIC = "bad_magic"
BAD_BODY = "bad_body"
BAD_JSON = "bad_json"
