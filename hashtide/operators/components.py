"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.checkpoints import checkpoint_root


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: link neighbours of each node to the smallest node around it.

    The large step moves the neighbours above the node, the small step those
    below it (and the node itself). Either keeps components as they are and
    shortens paths.
    """
    if large:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = around.where("b > a").join(low, "a").select(F.col("b").alias("x"), F.col("m").alias("y"))
    else:
        low = edges.groupBy("b").agg(F.min("a").alias("m"))
        moved = edges.join(low, "b").select(F.col("a").alias("x"), F.col("m").alias("y")).unionByName(
            low.select(F.col("b").alias("x"), F.col("m").alias("y"))
        )
    return moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates large-star and small-star steps, which need about
    log(nodes) rounds even on long chains, until the edges stop changing.
    Loops and repeated edges are allowed, edges with a null end are ignored,
    and a node known only from a loop is its own component. Each round is
    checkpointed, so a lost executor repeats one round at most.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.select("a", "b").where("a is not null and b is not null")
    loops = given.where("a = b").select(F.col("a").alias("node")).distinct()
    current = (
        given.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    )
    # An order-free digest of the edge set tells whether a round changed it.
    digest = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = digest(current)
    while before[0]:
        current = _star(_star(current, True), False).checkpoint()
        after = digest(current)
        if after == before:
            break
        before = after
    # Every remaining edge links a node to its component's smallest node.
    members = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    linked = members.unionByName(roots)
    alone = loops.join(linked, "node", "left_anti").select("node", F.col("node").alias("component"))
    return linked.unionByName(alone)
