"""Vector tables: whole-number vectors, matrices of Arrow columns, and searches that visit one shard at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.checkpoints import stored

# Rows of a shard's index, then blocks of queries. What the arrays mean is up to the index.
SHARD_ROWS_SCHEMA = "shard int, no int, ids binary, points binary, links binary, ranges binary"
QUERIES = (1 << 31) - 1
QUERY_BLOCK = 512
# Components must be smaller, so that scores of whole-number vectors fit into 64 bits.
LARGEST = 1 << 20


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, x)`` with ``x = floor(scale * component)`` in double precision, stored as a table.

    Rows without an id take no part, nor do vectors that are null or empty,
    hold a null, a value that is not finite or one of 2^20 or more, or have
    another length than most vectors of the table.
    """
    good = F.expr(f"size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < {LARGEST})")
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long"))
    vectors = embeddings.where("vec_id is not null").where(F.coalesce(good, F.lit(False)))
    vectors = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")), "whole-vectors")
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return vectors.where(F.size("x") == lengths["length"]) if lengths else vectors


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row per vector of a list column without nulls."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1)


def search_shards(index: DataFrame, queries: DataFrame, shards: int, search: Callable, kind: type, output: str) -> DataFrame:
    """Answers of every shard to every query.

    ``index`` holds ``SHARD_ROWS_SCHEMA`` rows, ``queries`` an id and a vector.
    A task gets the index rows of a shard once and then its query blocks one
    after another, so memory is bounded by one shard and a few blocks however many
    queries there are. ``search(rows)`` opens an index and returns a function
    from query ids and vectors to an Arrow batch of the ``output`` columns.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), QUERY_BLOCK):
                some = batch.slice(at, QUERY_BLOCK)
                ids, points = some.column(0).to_numpy().astype(np.int64), matrix(some.column(1)).astype(kind)
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([points.tobytes()])], ["ids", "points"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, found = None, [], None
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["shard"] != shard:
                    shard, rows, found = row["shard"], [], None
                if row["no"] != QUERIES:
                    rows.append(row)
                elif rows:
                    found = found or search(rows)
                    ids = np.frombuffer(row["ids"], np.int64)
                    yield found(ids, np.frombuffer(row["points"], kind).reshape(len(ids), -1))

    blocks = queries.mapInArrow(pack, "ids binary, points binary").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(QUERIES).alias("no"), "ids", "points",
        F.lit(None).cast("binary").alias("links"), F.lit(None).cast("binary").alias("ranges"),
    )
    dealt = index.unionByName(blocks).repartition(shards, "shard").sortWithinPartitions("shard", "no")
    return dealt.mapInArrow(answer, output)
