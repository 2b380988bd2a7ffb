"""Small envelope tables built in tests from plain records."""

from __future__ import annotations

from pyspark.sql import functions as F

from hashtide.functions.codec import encode_frame

RECORDS = "key binary, dt long, id long, text string, hashtags array<string>, partition int, offset long, ts long"


def envelopes(spark, records):
    """``records``: (key bytes or None, dt, id, text, tags, partition, offset, arrival seconds)."""
    df = spark.createDataFrame(records, RECORDS)
    return df.select(
        "key",
        encode_frame("dt", "id", "text", "hashtags", 1).alias("value"),
        F.lit("tagged-posts").alias("topic"),
        "partition",
        "offset",
        F.timestamp_seconds("ts").alias("timestamp"),
        F.lit(1).alias("timestamp_type"),
    )
