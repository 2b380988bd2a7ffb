"""Nearest neighbours by inner product, searched in robust-pruned directed graphs.

Vectors are dealt into shards of bounded size, and one graph is built per
shard. A node's neighbours are proposed by greedy searches in the graph so
far and then pruned: the nearest candidate is kept, and candidates much closer
to it than to the node are dropped, so edges stay few and point in all
directions. Queries run a beam search in every shard, and the best
of all shards are compared on the original vectors.

Largest inner product becomes smallest distance by one more component, which
lifts all vectors to the same length. Equal vectors are one node, so any
number of copies is found together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.checkpoints import stored
from hashtide.llm.vectors import SHARD_ROWS_SCHEMA, matrix, search_shards

# Vectors of one graph, which bounds a task's memory; and the least number of graphs, for parallel work.
SHARD_ROWS = 10_000
MIN_SHARDS = 6
DEGREE = 32
BEAM = 64
# Edges to points closer than this factor to an already kept neighbour are pruned.
RELAX = 1.2


def _distances(points: np.ndarray, sizes: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances, up to a constant per row, from each row's point to ``points[ids]``, whose squared lengths are ``sizes``."""
    return sizes[ids] - 2 * np.matmul(points[ids], rows[:, :, None])[:, :, 0]


def beam_search(points: np.ndarray, sizes: np.ndarray, graph: np.ndarray, rows: np.ndarray, beam: int, entries: np.ndarray) -> np.ndarray:
    """The ``beam`` nodes nearest to each row that a best-first walk from ``entries`` finds, nearest first; -1 pads.

    ``graph`` holds each node's neighbours, padded with -1, and ``sizes`` the
    squared lengths of ``points``; with zeros instead, the largest inner product
    is nearest. All rows walk at once.
    """
    count = len(rows)
    ids = np.full((count, beam), -1, np.int64)
    start = entries[:beam]
    ids[:, : len(start)] = start
    far = np.where(ids >= 0, _distances(points, sizes, rows, np.maximum(ids, 0)), np.inf)
    done = ids < 0
    while True:
        open_far = np.where(done, np.inf, far)
        pick = np.argmin(open_far, axis=1)
        alive = np.flatnonzero(np.isfinite(open_far[np.arange(count), pick]))
        if not len(alive):
            break
        done[alive, pick[alive]] = True
        offered = graph[ids[alive, pick[alive]]]
        fresh = (offered >= 0) & ~(offered[:, :, None] == ids[alive][:, None, :]).any(axis=2)
        new_far = np.where(fresh, _distances(points, sizes, rows[alive], np.maximum(offered, 0)), np.inf)
        all_ids, all_far = np.hstack([ids[alive], offered]), np.hstack([far[alive], new_far])
        all_done = np.hstack([done[alive], ~fresh])
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        take = lambda x: np.take_along_axis(x, best, axis=1)
        ids[alive], far[alive], done[alive] = take(all_ids), take(all_far), take(all_done)
    order = np.argsort(far, axis=1, kind="stable")
    ids = np.where(np.isfinite(far), ids, -1)
    return np.take_along_axis(ids, order, axis=1)


def robust_prune(points: np.ndarray, nodes: np.ndarray, offered: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each node out of ``offered`` (padded with -1), nearest first."""
    offered = np.sort(offered, axis=1)
    valid = (offered >= 0) & (offered != nodes[:, None])
    valid[:, 1:] &= offered[:, 1:] != offered[:, :-1]
    near = points[np.maximum(offered, 0)]
    size = np.einsum("qcd,qcd->qc", near, near)
    between = np.maximum(size[:, :, None] + size[:, None, :] - 2 * np.matmul(near, near.transpose(0, 2, 1)), 0)
    own = ((near - points[nodes][:, None, :]) ** 2).sum(axis=2)
    rows, out = np.arange(len(nodes)), np.full((len(nodes), degree), -1, np.int64)
    for k in range(degree):
        left = np.where(valid, own, np.inf)
        pick = np.argmin(left, axis=1)
        some = np.isfinite(left[rows, pick])
        if not some.any():
            break
        out[some, k] = offered[some, pick[some]]
        valid &= relax * relax * between[rows, pick] > own
        valid[rows, pick] = False
    return out


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX) -> np.ndarray:
    """Neighbours of every point (padded with -1). Points join in growing batches, each searching the graph so far."""
    n, sizes = len(points), (points**2).sum(axis=1)
    graph = np.full((n, degree), -1, np.int64)
    joined = min(n, 2 * beam)
    nodes = np.arange(joined)
    graph[:joined] = robust_prune(points, nodes, np.tile(nodes, (joined, 1)), degree, relax)
    while joined < n:
        batch = np.arange(joined, min(n, 2 * joined, joined + 1024))
        found = beam_search(points, sizes, graph, points[batch], beam, np.arange(1))
        graph[batch] = robust_prune(points, batch, np.hstack([found, _peers(points, batch, degree)]), degree, relax)
        # Edges back; a node with too many prunes them again.
        ends, starts = graph[batch].ravel(), np.repeat(batch, degree)
        keep = ends >= 0
        ends, starts = ends[keep], starts[keep]
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        nodes, first, counts = np.unique(ends, return_index=True, return_counts=True)
        for at in range(0, len(nodes), 1024):
            some, f, c = nodes[at : at + 1024], first[at : at + 1024], counts[at : at + 1024]
            # Hubs gather many edges back in one batch; they are offered in turns.
            for turn in range(0, int(c.max()), 2 * degree):
                more = np.full((len(some), 2 * degree), -1, np.int64)
                left = np.clip(c - turn, 0, 2 * degree)
                row = np.repeat(np.arange(len(some)), left)
                col = np.arange(len(row)) - np.repeat(np.cumsum(left) - left, left)
                more[row, col] = starts[np.repeat(f + turn, left) + col]
                touched = left > 0
                offered = np.hstack([graph[some[touched]], more[touched]])
                graph[some[touched]] = robust_prune(points, some[touched], offered, degree, relax)
        joined = int(batch[-1]) + 1
    return graph


def _peers(points: np.ndarray, batch: np.ndarray, count: int) -> np.ndarray:
    """Nearest points within a batch, which its members could not yet find by searching."""
    own = points[batch]
    size = (own**2).sum(axis=1)
    far = size[None, :] - 2 * own @ own.T
    np.fill_diagonal(far, np.inf)
    count = min(count, len(batch) - 1)
    return batch[np.argpartition(far, count - 1, axis=1)[:, :count]] if count > 0 else np.full((len(batch), 1), -1)


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component, so that all lie on a sphere.

    The component counts from the sphere's pole, where it is small for short
    vectors, so one very long vector does not round away what tells the others apart.
    """
    size = (vectors.astype(np.float64) ** 2).sum(axis=1)
    top = size.max()
    return np.hstack([vectors, (size / (np.sqrt(top) + np.sqrt(top - size)))[:, None]]).astype(np.float32)


def _build(degree: int, beam: int, relax: float):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        vectors = matrix(table.column("embedding")).astype(np.float32)[order]
        graph = build_graph(_lifted(vectors), degree, beam, relax).astype(np.int32)
        return pa.table({
            "shard": pa.array([table.column("shard")[0].as_py()], pa.int32()), "no": pa.array([0], pa.int32()),
            "ids": [ids[order].tobytes()], "points": [vectors.tobytes()], "links": [graph.tobytes()], "ranges": pa.array([None], pa.binary()),
        })

    return run


def _open(count: int, degree: int, beam: int):
    """Opener of a shard's graph for searches of ``count`` results."""

    def start(rows: list[dict]):
        ids = np.frombuffer(rows[0]["ids"], np.int64)
        points = np.frombuffer(rows[0]["points"], np.float32).reshape(len(ids), -1)
        graph = np.frombuffer(rows[0]["links"], np.int32).reshape(len(ids), degree)
        # Long vectors have large inner products with many queries, but few edges lead to them.
        longest = np.argsort(-(points.astype(np.float64) ** 2).sum(axis=1), kind="stable")[: beam // 2]

        def answer(queries: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
            found = beam_search(points, np.zeros(len(ids), np.float32), graph, vectors, max(beam, count), longest)[:, :count]
            some = found >= 0
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(queries, some.sum(axis=1))), pa.array(ids[found[some]])], ["query_id", "node"])

        return answer

    return start


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of rows whose vector is complete, finite and not zero."""
    good = F.expr("embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    return embeddings.where("vec_id is not null").where(F.coalesce(good, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def nearest_vectors(
    embeddings: DataFrame, query_filter: str, count: int = 20, shard_rows: int = SHARD_ROWS,
    degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX,
) -> DataFrame:
    """The ``count`` vectors of largest inner product for each row that meets ``query_filter``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    inner product in double precision; ties go to the smaller ``vec_id``. A row
    is not its own neighbour. Rows with a null, zero, incomplete or non-finite
    vector take no part. All vectors must have the same length. The search is
    approximate; a wider ``beam`` finds more.
    """
    vectors = stored(usable_vectors(embeddings), "vectors")
    # Of equal vectors, only the first few ids can be among the nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    known = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    members = stored(known.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.array_sort(F.collect_list("vec_id")).alias("members")), "vector-nodes")
    shards = max(MIN_SHARDS, -(-members.count() // shard_rows))
    dealt = members.select(F.col("node").alias("vec_id"), "embedding", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))
    index = stored(dealt.groupBy("shard").applyInArrow(_build(degree, beam, relax), SHARD_ROWS_SCHEMA), "vector-index")
    asked = vectors.where(query_filter)
    found = search_shards(index, asked, shards, _open(count + 1, degree, beam), np.float32, "query_id long, node long")
    product = F.aggregate(
        F.zip_with("query", "embedding", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda total, x: total + x
    )
    scored = (
        found.join(asked.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")), "query_id")
        .join(members, "node")
        .select("query_id", "members", product.alias("score"))
        .select("query_id", F.explode("members").alias("vec_id"), "score")
        .where("vec_id <> query_id")
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", best).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
