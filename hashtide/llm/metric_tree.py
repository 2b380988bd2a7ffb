"""Exact nearest vectors by inner product, searched best-first in M-trees.

Vectors are dealt into shards of bounded size, and each shard gets a tree of
pages. An entry of an inner page is a vector, the radius that covers all
vectors below it, and its distance to the page's own vector. A search opens
the page that can hold the nearest vectors first. The stored distances give
bounds by the triangle inequality, so most vectors that cannot be among the
best are passed over without a distance being computed.

Largest inner product becomes smallest distance by one more component, which
lifts all vectors of a shard to the same length. Distances only decide what is
passed over, with a margin for rounding; scores are whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.checkpoints import stored
from hashtide.llm.vectors import SHARD_ROWS_SCHEMA, matrix, search_shards, whole_vectors

# Vectors of one tree, which bounds a task's memory; and the least number of trees, for parallel work.
SHARD_ROWS = 50_000
MIN_SHARDS = 6
PAGE = 128
# Rounding errors of distances, relative to the longest vector, stay far below this.
MARGIN = 1e-6


class Page:
    """Entries of one tree node: vectors, their ids or child pages, covering radii and distances to the node's own vector."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, links: np.ndarray, radius: np.ndarray, parent: np.ndarray):
        self.points, self.ids, self.links, self.radius, self.parent = points, ids, links, radius, parent
        self.leaf = links[0] < 0


def build_tree(points: np.ndarray, ids: np.ndarray, page: int = PAGE) -> list[Page]:
    """Pages of a tree over whole-number vectors; the first is the root."""
    size = (points**2).sum(axis=1)
    top = size.max()
    # How far each lifted vector lies below the longest one, in the added component.
    drop = size / (np.sqrt(top) + np.sqrt(top - size) + (top == 0))
    far = lambda one, many: np.sqrt(((points[many] - points[one]) ** 2).sum(axis=1) + (drop[many] - drop[one]) ** 2)
    rng = np.random.default_rng(7)
    pages: list[Page | None] = [None]
    todo = [(0, np.arange(len(points)), None)]
    while todo:
        number, members, own = todo.pop()
        away = lambda some: np.zeros(len(some)) if own is None else far(own, some)
        if len(members) <= page:
            none = np.full(len(members), -1)
            pages[number] = Page(points[members], ids[members], none, np.zeros(len(members)), away(members))
            continue
        seeds = rng.choice(members, min(page, 2 * -(-len(members) // page)), replace=False)
        nearest = np.argmin(np.stack([far(s, members) for s in seeds]), axis=0)
        groups = [(s, members[nearest == i]) for i, s in enumerate(seeds) if (nearest == i).any()]
        if max(len(g) for _, g in groups) > 0.9 * len(members):  # copies or nearly so: split them evenly
            ordered = members[np.argsort(far(seeds[0], members), kind="stable")]
            groups = [(g[0], g) for g in np.array_split(ordered, min(page, -(-len(members) // page)))]
        heads = np.array([s for s, _ in groups])
        links = np.arange(len(pages), len(pages) + len(groups))
        radius = np.array([far(s, g).max() for s, g in groups])
        pages[number] = Page(points[heads], np.full(len(groups), -1), links, radius, away(heads))
        pages += [None] * len(groups)
        todo += [(int(link), g, s) for link, (s, g) in zip(links, groups)]
    return pages


def search_tree(pages: list[Page], ids: np.ndarray, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, scores)`` of the ``count`` best vectors for each query, best first, ties to smaller ids; score -inf pads.

    A query's own id is left out. At first each query opens its most promising
    page until it has ``count`` results. Then the most promising page of the
    whole block is opened next, for every query that cannot rule it out.
    """
    top = max(float((p.points**2).sum(axis=1).max()) for p in pages)
    reach, margin = (queries**2).sum(axis=1) + top, MARGIN * np.sqrt(top)
    if reach.max() >= 1 << 52:  # doubles would round such scores
        queries = queries.astype(np.longdouble)
    total = len(queries)
    best, best_ids = np.full((total, count), -np.inf, queries.dtype), np.full((total, count), -1)
    bound, near = np.full((total, len(pages)), np.inf), np.zeros((total, len(pages)))
    bound[:, 0] = 0
    limit = np.full(total, np.inf)

    def visit(number: int, rows: np.ndarray) -> None:
        page = pages[number]
        bound[rows, number] = np.inf
        # Distances to the page's own vector are known, so these bounds cost no new distance.
        possible = np.abs(near[rows, number][:, None] - page.parent) - page.radius <= limit[rows][:, None] + margin
        entries = np.flatnonzero(possible.any(axis=0))
        if not len(entries):
            return
        scores = queries[rows] @ page.points[entries].T
        if not page.leaf:
            distance = np.sqrt(np.maximum(reach[rows][:, None] - 2 * scores, 0))
            cells = np.ix_(rows, page.links[entries])
            near[cells] = distance
            bound[cells] = np.where(possible[:, entries], np.maximum(distance - page.radius[entries], 0), np.inf)
            return
        scores = np.where(page.ids[entries] == ids[rows][:, None], -np.inf, scores)
        better = (scores >= best[rows, -1][:, None]).any(axis=1) & np.isfinite(scores).any(axis=1)
        rows, scores = rows[better], scores[better]
        all_scores = np.hstack([best[rows], scores])
        all_ids = np.hstack([best_ids[rows], np.broadcast_to(page.ids[entries], scores.shape)])
        order = np.lexsort((all_ids, -all_scores), axis=-1)[:, :count]
        best[rows], best_ids[rows] = np.take_along_axis(all_scores, order, 1), np.take_along_axis(all_ids, order, 1)
        full = np.isfinite(best[rows, -1])
        limit[rows] = np.where(full, np.sqrt(np.maximum(reach[rows] - 2 * np.where(full, best[rows, -1], 0), 0)), np.inf)

    while len(open_rows := np.flatnonzero(np.isinf(limit) & np.isfinite(bound).any(axis=1))):
        choice = np.argmin(bound[open_rows], axis=1)
        for number in np.unique(choice):
            visit(int(number), open_rows[choice == number])
    while True:
        bound[bound > limit[:, None] + margin] = np.inf
        number = int(np.argmin(bound.min(axis=0)))
        rows = np.flatnonzero(np.isfinite(bound[:, number]))
        if not len(rows):
            return best_ids, best
        visit(number, rows)


def _build(table: pa.Table) -> pa.Table:
    """Index rows of one shard: a row per page."""
    points = matrix(table.column("x")).astype(np.float64)
    pages = build_tree(points, table.column("vec_id").to_numpy())
    packed = lambda values, kind: [np.ascontiguousarray(v, kind).tobytes() for v in values]
    return pa.table({
        "shard": pa.array([table.column("shard")[0].as_py()] * len(pages), pa.int32()),
        "no": pa.array(range(len(pages)), pa.int32()),
        "ids": packed((p.ids for p in pages), np.int64),
        "points": packed((p.points for p in pages), np.int32),
        "links": packed((p.links for p in pages), np.int32),
        "ranges": packed((np.stack([p.radius, p.parent]) for p in pages), np.float64),
    })


def _open(count: int):
    """Opener of a shard's index for searches of ``count`` results."""

    def start(rows: list[dict]):
        pages = []
        for row in rows:
            ids = np.frombuffer(row["ids"], np.int64)
            points = np.frombuffer(row["points"], np.int32).reshape(len(ids), -1).astype(np.float64)
            pages.append(Page(points, ids, np.frombuffer(row["links"], np.int32), *np.frombuffer(row["ranges"]).reshape(2, -1)))

        def answer(ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
            found, scores = search_tree(pages, ids, queries.astype(np.float64), count)
            some = np.isfinite(scores)
            who = np.repeat(ids, some.sum(axis=1))
            return pa.RecordBatch.from_arrays([pa.array(who), pa.array(found[some]), pa.array(scores[some].astype(np.int64))], ["query_id", "vec_id", "score"])

        return answer

    return start


def exact_nearest(embeddings: DataFrame, query_filter: str, count: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``count`` vectors of largest whole-number inner product for each row that meets ``query_filter``.

    Components count as ``floor(256 * component)``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``, and a row is not its own neighbour. Nothing is approximate. If
    there are fewer candidates, all are returned. See ``whole_vectors`` for rows
    that take no part; a row that occurs twice is found twice.
    """
    vectors = whole_vectors(embeddings)
    shards = max(MIN_SHARDS, -(-vectors.count() // shard_rows))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    index = stored(dealt.groupBy("shard").applyInArrow(_build, SHARD_ROWS_SCHEMA), "tree-pages")
    found = search_shards(index, vectors.where(query_filter), shards, _open(count), np.int32, "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
