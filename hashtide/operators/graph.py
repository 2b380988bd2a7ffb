"""The hashtag co-occurrence graph: pair counts, connected components, rank.

Iterative algorithms run as DataFrame joins and aggregations, and cut their
lineage with ``DataFrame.checkpoint()`` into the session's checkpoint folder
every few rounds, so a lost executor recomputes one round, not the whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.checkpoints import checkpoint_root
from hashtide.operators.components import connected_components
from hashtide.operators.messages import decoded_records

# Rounds between lineage cuts in the iterative algorithms.
CHECKPOINT_EVERY = 8


def tag_set_counts(envelopes: DataFrame) -> DataFrame:
    """Distinct tag sets of records (sorted, two or more tags) with how many records hold each.

    Identical sets -- retries, copies, common combinations -- are merged
    map-side before any pair is formed.
    """
    tags = F.array_sort(F.array_distinct("hashtags"))
    return (
        decoded_records(envelopes, fields=("hashtags",))
        .select(tags.alias("tags"))
        .where(F.size("tags") >= 2)
        .groupBy("tags")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def hashtag_cooccurrence(envelopes: DataFrame) -> DataFrame:
    """Records holding each unordered pair of distinct tags, ``tag_a < tag_b`` in byte order.

    Pairs are formed per distinct tag set and weighted by the set's record
    count, then summed with a partial aggregate. They stream out one by one,
    so a record with very many tags needs no memory for all its pairs.
    """
    first = tag_set_counts(envelopes).select("tags", "records", F.posexplode("tags").alias("i", "tag_a"))
    return (
        first.select("records", "tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("records").alias("records"))
    )


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "records").unionByName(
        edges.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), "records")
    )


def hashtag_components(cooccurrence: DataFrame, min_records: int = 5) -> DataFrame:
    """Connected components of the graph of pairs seen together in ``min_records`` or more records.

    Long chains of tags settle in few rounds (see ``connected_components``).
    A component is named by its smallest tag.
    """
    edges = cooccurrence.where(F.col("records") >= min_records).select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("hashtag"), "component", "size")


def hashtag_rank(cooccurrence: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Weighted PageRank of tags on the undirected co-occurrence graph.

    ``r(v) = (1-d)/n + d * sum_u r(u) w(u,v) / W(u)``, iterated from the
    uniform vector until the largest change is below ``tolerance``. Every
    node has an edge, so no rank leaks and the ranks keep summing to 1.
    Convergence is checked, and lineage cut, every ``CHECKPOINT_EVERY``
    rounds; the stop test compares the last two rounds.
    """
    checkpoint_root(cooccurrence.sparkSession)
    edges = _undirected(cooccurrence.checkpoint())
    out_weight = edges.groupBy("src").agg(F.sum("records").alias("w_out"))
    transitions = (
        edges.join(out_weight, "src").select("src", "dst", (F.col("records") / F.col("w_out")).alias("p")).checkpoint()
    )
    nodes = out_weight.select(F.col("src").alias("tag"))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("tag").alias("hashtag"), F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n
    ranks = nodes.select("tag", F.lit(1.0 / n).alias("rank")).checkpoint()

    def step(r: DataFrame) -> DataFrame:
        flow = transitions.join(r.withColumnRenamed("tag", "src"), "src").groupBy(F.col("dst").alias("tag")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        return flow.select("tag", (F.lit(teleport) + F.lit(damping) * F.col("inflow")).alias("rank"))

    while True:  # each round shrinks the change by the damping factor, so this ends
        for _ in range(CHECKPOINT_EVERY - 1):
            ranks = step(ranks)
        previous = ranks.checkpoint()
        ranks = step(previous).checkpoint()
        change = previous.join(ranks.withColumnRenamed("rank", "new"), "tag").agg(
            F.max(F.abs(F.col("new") - F.col("rank"))).alias("d")
        ).first()["d"]
        if change < tolerance:
            break
    return ranks.select(F.col("tag").alias("hashtag"), "rank")
