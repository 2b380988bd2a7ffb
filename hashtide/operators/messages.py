"""Jobs that convert whole tables or streams between envelopes and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.functions.codec import (
    RECORD_FIELDS,
    decode_body,
    decode_error,
    encode_frame,
    frame_body,
    frame_error,
    frame_schema_id,
)
from hashtide.functions.columns import utf8_text
from hashtide.schemas import DEFAULT_SCHEMA_ID


def envelope_projection(envelopes: DataFrame) -> DataFrame:
    """Key as UTF-8 text and the value bytes; broker metadata other than the position is dropped."""
    return envelopes.select("partition", "offset", utf8_text("key").alias("key"), "value")


def split_frames(envelopes: DataFrame) -> DataFrame:
    """Header check per message: schema id and body length, or why the header is unusable."""
    err = frame_error("value")
    ok = err.isNull()
    return envelopes.select(
        "partition",
        "offset",
        F.when(ok, frame_schema_id("value")).alias("schema_id"),
        F.when(ok, F.octet_length("value") - 5).alias("body_length"),
        err.alias("error"),
    )


def with_decoded(envelopes: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS, codec: str = "arrow") -> DataFrame:
    """Adds ``rec`` (a struct of the decoded ``fields``, null when undecodable) and ``error``.

    The body decoder only sees values whose header is intact, and runs once
    per row however many record fields are read later.
    """
    body = F.when(frame_error("value").isNull(), frame_body("value"))
    decoded = envelopes.withColumn("rec", decode_body(body, fields, codec))
    return decoded.withColumn("error", decode_error("value", "rec"))


def decode_records(envelopes: DataFrame, codec: str = "arrow") -> DataFrame:
    """One row per message: author (key as UTF-8), the record fields, and an error code."""
    return with_decoded(envelopes, codec=codec).select(
        "partition",
        "offset",
        utf8_text("key").alias("author"),
        F.col("rec.dt").alias("dt"),
        F.col("rec.id").alias("id"),
        F.col("rec.text").alias("text"),
        F.col("rec.hashtags").alias("hashtags"),
        "error",
    )


def decoded_records(envelopes: DataFrame, *extra: str, fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Decodable messages only: ``author``, the record ``fields``, and any envelope columns named."""
    return (
        with_decoded(envelopes, fields)
        .where(F.col("rec").isNotNull())
        .select(*extra, utf8_text("key").alias("author"), *[f"rec.{f}" for f in fields])
    )


def corrupt_fallback(envelopes: DataFrame) -> DataFrame:
    """Every message as a record; undecodable ones become ``(-1, -1, <error>, [])``.

    Corruption is told by ``error``, since ``dt = -1`` is a legal value.
    """
    d = with_decoded(envelopes)
    bad = F.col("rec").isNull()
    return d.select(
        "partition",
        "offset",
        F.when(bad, F.lit(-1).cast("bigint")).otherwise(F.col("rec.dt")).alias("dt"),
        F.when(bad, F.lit(-1).cast("bigint")).otherwise(F.col("rec.id")).alias("id"),
        F.when(bad, F.col("error")).otherwise(F.col("rec.text")).alias("text"),
        F.when(bad, F.array().cast("array<string>")).otherwise(F.col("rec.hashtags")).alias("hashtags"),
        "error",
    )


def encode_records(records: DataFrame, schema_id: int = DEFAULT_SCHEMA_ID, codec: str = "arrow") -> DataFrame:
    """Author-keyed records to envelopes: UTF-8 author key, framed Avro value."""
    return records.select(
        "id",
        "received_at",
        F.encode("author", "UTF-8").alias("key"),
        encode_frame("dt", "id", "text", "hashtags", schema_id, codec).alias("value"),
    )


def split_quarantine(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed records, quarantined envelopes with their error code) of ``with_decoded`` rows.

    Both sides read ``decoded``, so store it first for the body to be decoded once.
    """
    good = decoded.where(F.col("error").isNull()).select(
        "topic", "partition", "offset", "timestamp", utf8_text("key").alias("author"), "rec.*"
    )
    bad = decoded.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "timestamp", "key", "value", "error")
    return good, bad


def corrupt_frame_report(envelopes: DataFrame) -> DataFrame:
    """Undecodable messages per (partition, error), with their share of the partition.

    The partition's total is summed over its few error codes, so the topic is decoded once.
    """
    per = with_decoded(envelopes, ("dt",)).groupBy("partition", "error").agg(F.count(F.lit(1)).alias("messages"))
    total = F.sum("messages").over(Window.partitionBy("partition"))
    return per.withColumn("share", F.col("messages") / total).where(F.col("error").isNotNull())


def schema_id_report(envelopes: DataFrame) -> DataFrame:
    """Messages per header schema id, and how many of them decode."""
    return (
        with_decoded(envelopes, ("dt",))
        .where(frame_error("value").isNull())
        .groupBy(frame_schema_id("value").alias("schema_id"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count("rec").alias("decoded"))
    )


def frame_round_trip(envelopes: DataFrame) -> DataFrame:
    """Re-encode each decodable message with its own schema id and compare.

    ``same_record``: the new frame decodes to the same fields.
    ``same_bytes``: the new frame equals the original; false for frames that
    were legal but not canonical (trailing bytes, split or negative array
    blocks, invalid UTF-8).
    """
    d = with_decoded(envelopes).where(F.col("rec").isNotNull())
    again = d.withColumn(
        "frame", encode_frame("rec.dt", "rec.id", "rec.text", "rec.hashtags", frame_schema_id("value"))
    )
    again = again.withColumn("rec2", decode_body(frame_body("frame")))
    same_record = (
        (F.col("rec2.dt") == F.col("rec.dt"))
        & (F.col("rec2.id") == F.col("rec.id"))
        & (F.col("rec2.text") == F.col("rec.text"))
        & (F.col("rec2.hashtags") == F.col("rec.hashtags"))
    )
    return again.select(
        "partition",
        "offset",
        F.coalesce(same_record, F.lit(False)).alias("same_record"),
        (F.col("frame") == F.col("value")).alias("same_bytes"),
    )


# DuckDB SQL (over a view named ``envelopes``) stating the header check.
SPLIT_FRAMES_SQL = """SELECT "partition", "offset",
       CASE WHEN err IS NULL THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS schema_id,
       CASE WHEN err IS NULL THEN CAST(octet_length(value) - 5 AS INTEGER) END AS body_length, err AS error
FROM (SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN octet_length(value) = 0 THEN 'short_header'
                     WHEN substr(hex(value), 1, 2) <> '00' THEN 'bad_magic'
                     WHEN octet_length(value) < 5 THEN 'short_header' END AS err
      FROM envelopes)"""
