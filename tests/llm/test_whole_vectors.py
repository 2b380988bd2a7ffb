"""Exact search and whitening over whole-number vectors."""

import numpy as np
import pytest

from hashtide.llm.metric_tree import build_tree, exact_nearest, search_tree
from hashtide.llm.whitening import matrix_sign, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def whole(rows):
    good = {i: v for i, v, *_ in rows if v and all(x is not None and np.isfinite(x) for x in v)}
    return {i: np.floor(np.array(v, np.float64) * 256).astype(int) for i, v in good.items()}


def brute_force(rows, asked, count):
    x = whole(rows)
    out = set()
    for q in filter(asked, x):
        ordered = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q)[:count]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(ordered, 1)}
    return out


def odd_rows():
    """Made-up vectors: copies, ties, one very long vector, and rows that cannot take part."""
    rng = np.random.default_rng(5)
    vectors = np.vstack([rng.normal(size=(300, 6)) * 0.3 + 3 * rng.integers(-1, 2, (300, 6)), np.zeros((2, 6)), np.full((1, 6), 900.0)])
    rows = [(i, [float(np.float32(c)) for c in v], 0) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[7][1], 0) for i in range(400)]
    bad = [None, [], [None] * 6, [float("nan")] * 6, [1.0, float("inf"), 1.0, 1.0, 1.0, 1.0]]
    return rows + [(5000 + i, v, None) for i, v in enumerate(bad)]


def test_search_equals_brute_force(spark, small):
    frame = spark.read.parquet(f"{small}/embeddings.parquet")
    rows = [tuple(r) for r in frame.collect()]
    assert {tuple(r) for r in exact_nearest(frame, "vec_id % 50 = 0").collect()} == brute_force(rows, lambda i: i % 50 == 0, 5)


@pytest.mark.parametrize("shard_rows", [50_000, 40])
def test_search_with_copies_ties_and_unusable_vectors(spark, shard_rows):
    frame = spark.createDataFrame(odd_rows(), SCHEMA)
    got = exact_nearest(frame, "vec_id % 7 = 0", 4, shard_rows).collect()
    assert {tuple(r) for r in got} == brute_force(odd_rows(), lambda i: i % 7 == 0, 4)


def test_search_of_few_and_no_vectors(spark):
    assert exact_nearest(spark.createDataFrame([], SCHEMA), "true").count() == 0
    assert exact_nearest(spark.createDataFrame([(1, [1.0], 0)], SCHEMA), "true").count() == 0
    assert exact_nearest(spark.createDataFrame([(1, [1.0], 0), (-2, [2.0], 0)], SCHEMA), "true").count() == 2


def test_tree_passes_over_distant_pages():
    """In well-separated groups, a search computes few of the distances and still finds the best."""
    rng = np.random.default_rng(1)
    centres = np.eye(40) * 2000
    points = np.rint(np.repeat(centres, 200, axis=0) + rng.normal(size=(8000, 40)) * 20)
    pages = build_tree(points, np.arange(8000), 64)
    leaves = [p for p in pages if p.leaf]
    assert sorted(np.concatenate([p.ids for p in leaves])) == list(range(8000))
    opened = set()
    for p in leaves:
        p.points = _Watched(p.points, opened)
    ids, scores = search_tree(pages, np.array([5]), points[5:6], 5)
    want = sorted((-float(points[5] @ v), i) for i, v in enumerate(points) if i != 5)[:5]
    assert list(ids[0]) == [i for _, i in want] and list(scores[0]) == [-s for s, _ in want]
    assert len(opened) < len(leaves) / 4


class _Watched:
    """An array that notes when its rows are read for scores."""

    def __init__(self, array, opened):
        self.array, self.opened = array, opened

    def __pow__(self, power):
        return self.array**power

    def __getitem__(self, rows):
        self.opened.add(id(self))
        return self.array[rows]


def check_whitening(rows, got):
    x = whole(rows)
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T.astype(float), bias=True).reshape(fit.shape[1], -1)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    count = min(4, fit.shape[1])
    assert len(got) == len(x) * count
    signs = {}
    for r in got:
        v, k = x[r["vec_id"]], r["component"] - 1
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(v, total))
        assert abs(r["explained"] - values[k] / values.sum()) <= 1e-9 * r["explained"] and r["identity_error"] < 1e-9
        want = float((v - total / n) @ axes[:, k] / np.sqrt(values[k]))
        if abs(want) > 1e-6:
            assert signs.setdefault(k, np.sign(want * r["whitened"])) * r["whitened"] == pytest.approx(want, rel=1e-6, abs=1e-8)


def test_whitening_equals_direct_decomposition(spark, small):
    frame = spark.read.parquet(f"{small}/embeddings.parquet")
    check_whitening([tuple(r) for r in frame.collect()], whiten(frame).collect())


def test_whitening_of_odd_rows(spark):
    check_whitening(odd_rows(), whiten(spark.createDataFrame(odd_rows(), SCHEMA)).collect())
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).collect()
    assert len(same) == 4 and all(r["whitened"] is None and r["n"] == 1 and r["deviation"] == 0 for r in same)
    line = whiten(spark.createDataFrame([(i, [float(i), float(i)], 0) for i in range(5)], SCHEMA)).collect()
    assert {r["component"] for r in line if r["whitened"] is None} == {2} and all(r["identity_error"] < 1e-9 for r in line)


@pytest.mark.parametrize("values", [[5, 5, 5, 1], [3, 2, 1, 0, 0, 0], [1e12, 1, 1e-6, 1e-6], [-4, 4, 0, 1], list(range(60)), [2, 2 + 1e-13, 1, 1]])
def test_components_of_known_spectra(values):
    rng = np.random.default_rng(len(values))
    basis = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    a = basis * np.array(values, float) @ basis.T
    a = (a + a.T) / 2
    found, axes = principal_components(a)
    size = np.abs(values).max()
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-13 * len(values) * size)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
    assert np.abs(a @ axes - axes * found).max() < 1e-13 * len(values) * size


def test_polar_factor_is_a_sign():
    a = np.diag([3.0, 1e-3, -1e-6, -2.0])
    assert np.allclose(matrix_sign(a), np.diag([1, 1, -1, -1]), atol=1e-12)
