"""Reports on how messages spread over keys and partitions of a topic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.functions.columns import utf8_text


def author_record_counts(envelopes: DataFrame) -> DataFrame:
    """Messages per author key (null key its own group) and each key's share of all messages.

    The total is a scalar subquery, evaluated once and folded in as a
    constant, so no global window or cross join gathers the keys.
    """
    per = envelopes.groupBy(utf8_text("key").alias("author")).agg(F.count(F.lit(1)).alias("messages"))
    total = envelopes.agg(F.count(F.lit(1)).alias("n"))
    return per.select("author", "messages", (F.col("messages") / total.scalar()).alias("share"))


def partition_balance_report(envelopes: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct keys, heaviest key, offset range.

    Keys are first counted per (partition, key) with a map-side partial
    aggregate; the per-partition step then only reads that small table.
    The heaviest key is a ``min_by`` on (-count, key bytes), so ties go to
    the smallest key.
    """
    per_key = envelopes.groupBy("partition", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    keyed = F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key").alias("k")))
    top = F.min_by(F.struct(F.col("key").alias("k"), F.col("n").alias("n")), keyed)
    return per_key.groupBy("partition").agg(
        F.sum("n").alias("messages"),
        F.count("key").alias("distinct_keys"),
        top.alias("top"),
        F.min("lo").alias("min_offset"),
        F.max("hi").alias("max_offset"),
    ).select(
        "partition",
        "messages",
        "distinct_keys",
        utf8_text("top.k").alias("top_key"),
        F.col("top.n").alias("top_key_messages"),
        "min_offset",
        "max_offset",
    )


def author_hot_key_salting_report(envelopes: DataFrame, fill: str = "0.1") -> DataFrame:
    """Share of each topic partition an author key holds, and the salt buckets that would even the load.

    ``salt_buckets`` is the least number of buckets the author's messages must
    be split over so that one bucket holds at most ``fill`` (an exact decimal)
    of an even partition load. Null keys form one group.
    """
    part = Fraction(fill)
    per_key = envelopes.groupBy("partition", utf8_text("key").alias("author")).agg(F.count(F.lit(1)).alias("messages"))
    totals = per_key.groupBy("partition").agg(F.sum("messages").alias("total"))
    load = totals.agg(F.sum("total").alias("n"), F.count(F.lit(1)).alias("p"))
    # messages / buckets <= fill * n / p, in whole numbers.
    need = F.sum("messages").over(Window.partitionBy("author")) * load.select("p").scalar() * F.lit(part.denominator)
    room = load.select("n").scalar() * F.lit(part.numerator)
    over = F.pmod(need, room)
    return per_key.join(totals, "partition").select(
        "author",
        "partition",
        "messages",
        (F.col("messages") / F.col("total")).alias("partition_share"),
        (((need - over) / room).cast("bigint") + F.when(over > 0, 1).otherwise(0)).alias("salt_buckets"),
    )
