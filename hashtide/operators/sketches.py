"""Approximate answers in bounded memory per group.

Distinct counts use the DataSketches HLL aggregate: a few kilobytes per
group at most, exact while a group is small, and mergeable across tasks so
the partial aggregate runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.functions.columns import day_start, to_event_time, window_floor
from hashtide.operators.counts import occurrences

# 2^12 HLL buckets: relative standard error about 1.6%.
HLL_LG_K = 12


def _counted(value: str):
    """The value with a mark in front, since sketches pass over empty strings; null stays null."""
    return F.concat(F.lit("="), F.col(value))


def approx_distinct_authors_per_hashtag(envelopes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null authors per (UTC day of event time, hashtag)."""
    occ = occurrences(envelopes, "author").select(to_event_time("dt").alias("t"), "hashtag", "author")
    return (
        occ.where(F.col("t").isNotNull())
        .groupBy(day_start("t").alias("day"), "hashtag")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_counted("author"), lg_k)).alias("authors_est"))
    )


def approx_distinct_hashtags_per_hour(envelopes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct exact-string hashtags per hour of event time."""
    occ = occurrences(envelopes).select(to_event_time("dt").alias("t"), "hashtag")
    return (
        occ.where(F.col("t").isNotNull())
        .groupBy(window_floor("t", 3_600_000_000).alias("window_start"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_counted("hashtag"), lg_k)).alias("tags_est"))
    )


def approx_top_hashtags(envelopes: DataFrame, support: float = 0.0015, tracked: int = 10_000) -> DataFrame:
    """Heavy-hitter hashtags: those estimated to hold at least ``support`` of all occurrences.

    A frequent-items sketch of ``tracked`` tags is filled in every task and
    merged, so memory stays the same however many tags there are. Estimates are
    off by at most 3.5 / ``tracked`` of all occurrences; with the defaults, every
    tag at or above 0.2 % is reported and none below 0.1 %.
    """
    most = int(1 / support) + 1
    found = occurrences(envelopes).agg(F.expr(f"approx_top_k(hashtag, {most}, {tracked})").alias("top"), F.count("hashtag").alias("n"))
    return found.select("n", F.inline("top").alias("hashtag", "est_count")).where(F.col("est_count") >= support * F.col("n")).drop("n")
