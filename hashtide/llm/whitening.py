"""Whiten embeddings along the principal components of their covariance.

Spark sums the covariance over all distinct vectors. Its eigenvectors are found
by spectral divide-and-conquer: the polar factor of the covariance, shifted so
that its spectrum straddles zero, is a matrix sign. That gives the projector
onto the components above the shift, and the space splits into two invariant
parts, each split again until single components are left. The polar factor
comes from the QR-based dynamically weighted Halley iteration, which needs only
QR factorisations and products.

The matrix has one row per dimension, whatever the number of vectors, so it is
decomposed on the driver and the few components kept are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.checkpoints import stored
from hashtide.llm.vectors import matrix, whole_vectors

COMPONENTS = 4
EPS = np.finfo(np.float64).eps


def matrix_sign(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: its eigenvectors with eigenvalues of 1 and -1."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS
    for _ in range(30):
        # Weights that raise the smallest singular value the most, given its lower bound.
        d = np.cbrt(4 * (1 - low**2) / low**4)
        w = np.sqrt(1 + d)
        p = w + np.sqrt(max(8 - 4 * d + 8 * (2 - low**2) / (low**2 * w), 0)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        after = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        after = (after + after.T) / 2
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        moved, x = np.linalg.norm(after - x), after
        if moved < 10 * EPS * n and 1 - low < 10 * EPS:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first ``k`` columns span the larger components; None if all are equal."""
    n, size = len(a), np.linalg.norm(a)
    middle = np.trace(a) / n
    spread = np.linalg.norm(a - middle * np.eye(n))
    if spread <= 4 * EPS * n * size:
        return None
    rng = np.random.default_rng(3)
    best = None
    # The mean lies inside the spectrum. Shifts beside it serve where an eigenvalue happens to be near it.
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        shifted = a - (middle + step * spread / np.sqrt(n)) * np.eye(n)
        projector = (np.eye(n) + matrix_sign(shifted)) / 2
        k = int(np.rint(np.trace(projector)))
        if not 0 < k < n:
            continue
        basis = np.linalg.qr(projector @ rng.normal(size=(n, k)))[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        left = np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])
        if best is None or left < best[0]:
            best = left, basis, k
        if left <= 20 * EPS * n * size:
            break
    return best[1:] if best else None


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns.

    The largest entry of each vector is positive. Equal eigenvalues share a
    space, of which any orthogonal basis is returned.
    """
    done, todo = [], [np.eye(len(a))]
    while todo:
        basis = todo.pop()
        part = basis.T @ a @ basis
        split = _split((part + part.T) / 2) if basis.shape[1] > 1 else None
        if split is None:
            done.append(basis)
        else:
            inner, k = split
            todo += [basis @ inner[:, :k], basis @ inner[:, k:]]
    vectors = np.linalg.qr(np.hstack(done))[0] if done else np.zeros((0, 0))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    return values, vectors * np.where(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)


def _summed(vectors: DataFrame, parts: Callable[[np.ndarray], np.ndarray], size: int, kind: type = np.float64) -> np.ndarray:
    """Sum over all vectors of the ``size`` numbers that ``parts`` returns for a block of them.

    Each task sends one number per place, and places are added up on executors.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + parts(matrix(batch.column(0)))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["place", "part"])

    sums = vectors.select("x").mapInArrow(add, f"place int, part {'long' if kind is np.int64 else 'double'}").groupBy("place").agg(F.sum("part").alias("total"))
    out = np.zeros(size, kind)
    for place, total in sums.collect():
        out[place] = total
    return out


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """Sum over dimensions of ``(n * x - total)^2``, exact; null where it passes 64 bits."""
    rough = ((n * x.astype(np.float64) - total) ** 2).sum(axis=1)
    if rough.max() < 2.0**62:
        return pa.array(((n * x - total) ** 2).sum(axis=1))
    exact = ((n * x.astype(object) - total.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 1 << 63 else None for v in exact], pa.int64())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of each vector along the leading components, scaled to unit variance.

    Components count as ``floor(256 * component)``. Mean and covariance are
    those of the distinct vectors, so copies do not weigh. Returns ``vec_id``,
    ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (sum over
    dimensions of ``(n * x - total)^2``; null beyond 64 bits), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (largest entry
    of the whitened covariance minus the identity). Where vectors do not vary
    along a component, ``whitened`` is null. See ``whole_vectors`` for rows that
    take no part; a row that occurs twice is returned twice.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = whole_vectors(embeddings)
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    one = distinct.first()
    if one is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    n, dims = distinct.count(), len(one["x"])
    total = _summed(distinct, lambda x: x.sum(axis=0), dims, np.int64)
    mean = total / n

    def products(points: np.ndarray) -> np.ndarray:
        return (points.T @ points).ravel()

    covariance = _summed(distinct, lambda x: products(x - mean), dims * dims).reshape(dims, dims) / n
    values, axes = principal_components(covariance)
    count = min(components, dims)
    varied = int((values[:count] > 100 * EPS * dims * max(values[0], 0)).sum())
    scaled = axes[:, :varied] / np.sqrt(values[:varied])
    white = _summed(distinct, lambda x: products((x - mean) @ scaled), varied * varied).reshape(varied, varied) / n
    error = float(np.abs(white - np.eye(varied)).max()) if varied else 0.0
    explained = values[:count] / np.trace(covariance) if varied else np.zeros(count)
    shared = embeddings.sparkSession.sparkContext.broadcast((total, mean, scaled))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, mean, scaled = shared.value
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column("x"))
            along = np.full((len(x), count), np.nan)
            along[:, :varied] = (x - mean) @ scaled
            repeat = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(repeat)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(repeat), n)),
                    _deviations(x, n, total).take(pa.array(repeat)),
                    pa.array(along.ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(repeat), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, schema)
