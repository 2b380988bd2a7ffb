"""Remove lines that occur earlier in the corpus, exactly or within a few edits.

Near lines are found by segment partition. A line is cut into ``edits + 1``
segments; if another line is within ``edits`` edits, one segment is found
unchanged in it, close to the same place. So segments are indexed by length of
line and number of segment, and every line probes that index with its
substrings at the places where a segment could have moved to. Lines that meet
are compared by a banded bit-parallel edit distance.

Only signatures of lines are shuffled, never all texts. Equal lines of a task
are merged first, so a line that a third of all documents share is one row per
task. Where many different lines share a segment (a form filled in many ways),
a digest of their character pairs is compared in the join itself and keeps
lines apart that differ too much, before any pair is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.checkpoints import stored
from hashtide.llm.names import unused_name
from hashtide.llm.wordarrays import bounded_batches

MAX_EDITS = 2
# Shorter lines only repeat by being equal: a few edits would make different ones alike.
MIN_NEAR_CHARS = 20
BASE = 0x9E3779B97F4A7C15


def segment_spans(lengths: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray, bool]]:
    """``(target length, segment, start, size, probe)`` for lines of the given lengths, one kind of span at a time.

    The first ``edits + 1`` spans are a line's own segments, the longer ones
    last. The others probe the index of lines up to ``edits`` shorter: a segment
    can only have moved as far as edits before it and edits after it allow.
    """
    parts = edits + 1
    for gap in (None, *range(parts)):
        target = lengths - (gap or 0)
        small, longer = np.divmod(target, parts)
        for i in range(parts):
            start, size = i * small + np.maximum(0, i - parts + longer), small + (i >= parts - longer)
            if gap is None:
                yield target, i, start, size, False
                continue
            for move in range(max(-i, gap - (edits - i)), min(i, gap + (edits - i)) + 1):
                yield target, i, start + move, size, True


def _signatures(edits: int, min_chars: int):
    mixer = np.uint64(0xD6E8FEB86659FD93)

    def signed(lines: list[str], marks: np.ndarray, scales: dict) -> pa.RecordBatch:
        codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        if len(scales.get("up", ())) < len(codes):
            n = 1 << (len(codes) - 1).bit_length()
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                scales[name] = np.full(n, base, np.uint64)
                scales[name][0] = 1
                np.cumprod(scales[name], out=scales[name])
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        starts = np.cumsum(lengths) - lengths
        # Parity of how often character pairs of each of 64 kinds occur; one edit changes four bits at most.
        pairs = codes * np.uint64(BASE)
        pairs[:-1] += codes[1:]
        pairs = np.uint64(1) << ((pairs * mixer) >> np.uint64(58))
        pairs[starts + lengths - 1] = 0
        pairs = np.bitwise_xor.reduceat(pairs, starts).view(np.int64)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(7)) * scales["up"][: len(codes)], out=sums[1:])
        keys, probe = [], []
        for target, i, start, size, probing in segment_spans(lengths, edits):
            at = starts + start
            h = (sums[at + size] - sums[at]) * scales["down"][at]
            h = ((h ^ (h >> np.uint64(31))) + (target * 64 + i).astype(np.uint64)) * mixer
            keys.append((h ^ (h >> np.uint64(32))).view(np.int64))
            probe.append(np.full(len(lines), probing))
        columns = [np.concatenate(keys), np.concatenate(probe), np.tile(marks, len(keys)), np.tile(pairs, len(keys))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "probe", "line", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scales: dict[str, np.ndarray] = {}
        for batch in batches:
            # Equal lines once per batch.
            marks, first = np.unique(batch.column("line").to_numpy(), return_index=True)
            once = pa.RecordBatch.from_arrays([batch.column("text").take(pa.array(first)), pa.array(marks)], ["text", "line"])
            for some in bounded_batches([once], "text", 1 << 21):
                yield signed(some.column("text").to_pylist(), some.column("line").to_numpy(), scales)

    return run


def within_edits(left: list[str], right: list[str], edits: int) -> np.ndarray:
    """Whether each pair of strings is within ``edits`` edits, all pairs at once.

    Bit-parallel dynamic programming on a diagonal band of ``2 * edits + 1``
    cells: one machine word per pair holds the band's vertical differences,
    and each step moves all bands one character on.
    """
    if not left:
        return np.zeros(0, bool)
    band = 2 * edits + 1
    n, m = np.fromiter(map(len, left), np.int64, len(left)), np.fromiter(map(len, right), np.int64, len(right))
    width = int(max(n.max(), m.max()))

    def grid(strings: list[str], lengths: np.ndarray, before: int, after: int, blank: int) -> np.ndarray:
        out = np.full((len(strings), before + width + after), blank, np.int32)
        codes = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
        out[np.repeat(np.arange(len(strings)), lengths), before + np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = codes
        return out

    a, b = grid(left, n, edits, edits, -1), grid(right, m, 0, 0, -2)
    one, full = np.uint64(1), np.uint64((1 << band) - 1)
    # Bit k stands for row j - edits + k while column j is worked on. Down column 0 each row
    # costs one more than the row above; rows above the table cost nothing.
    up = np.full(len(left), (1 << band) - (1 << edits), np.uint64)
    down = np.zeros(len(left), np.uint64)
    diagonal = np.zeros(len(left), np.int64)
    gap = n - m
    result = np.where(m == 0, n, 0)
    for j in range(width):
        match = np.zeros(len(left), np.uint64)
        for k in range(band):
            match |= (a[:, j + k] == b[:, j]).astype(np.uint64) << np.uint64(k)
        same = ((((match & up) + up) ^ up) | match | down) & full
        right_up, right_down = (down | ~(same | up)) & full, same & up
        diagonal += 1 - ((same >> np.uint64(edits)) & one).astype(np.int64)
        # The band moves one row down with the next column.
        up, down = (right_down | ~((same >> one) | right_up)) & full, (same >> one) & right_up
        ended = m == j + 1
        if ended.any():
            # From the main diagonal along the last column to the last row.
            total = diagonal.copy()
            for t in range(1, edits + 1):
                below, above = np.uint64(edits + t - 1), np.uint64(edits - t)
                total += np.where(gap >= t, ((up >> below) & one).astype(np.int64) - ((down >> below) & one).astype(np.int64), 0)
                total -= np.where(-gap >= t, ((up >> above) & one).astype(np.int64) - ((down >> above) & one).astype(np.int64), 0)
            result = np.where(ended, total, result)
    return (np.abs(gap) <= edits) & (result <= edits)


def _verify(edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left").to_pylist(), batch.column("right").to_pylist()
            lengths = np.fromiter(map(len, left), np.int64, len(left)) + edits
            order = np.argsort(lengths, kind="stable")
            near = np.zeros(len(left), bool)
            at = 0
            while at < len(order):  # pairs of similar length together, fewer of them if they are long
                cells = lengths[order[at : at + 4096]] * np.arange(1, min(4096, len(order) - at) + 1)
                some = order[at : at + max(1, int(np.searchsorted(cells, 1 << 21)))]
                near[some] = within_edits([left[i] for i in some], [right[i] for i in some], edits)
                at += len(some)
            yield batch.filter(pa.array(near)).select(["a", "b"])

    return run


def corpus_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, no, text, line)``: every line of every text with its number from 0 and a 64-bit hash."""
    lines = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("no", "text"))
    return lines.where(F.col("text").rlike(r"[^ \t\x0B\f\r]")).withColumn("line", F.xxhash64("text"))


def near_line_pairs(lines: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """Pairs ``(a, b)`` of hashes of different lines within ``edits`` edits, each pair once."""
    if min_chars < (edits + 1) ** 2:
        raise ValueError("lines must be long enough for their segments to outlast the edits")
    marks = lines.where(F.length("text") >= min_chars).select("text", "line").mapInArrow(
        _signatures(edits, min_chars), "segment long, probe boolean, line long, pairs long"
    )
    # A common line sends its marks from every batch. The index keeps each once, so copies meet one row and not each other.
    marks = marks.repartition("segment")
    # Both sides of the join are the same rows, so they are made and shuffled once; which of them index
    # and which probe is told in the join.
    index = marks.distinct().select("segment", F.col("line").alias("a"), F.col("pairs").alias("pairs_a"), F.col("probe").alias("probe_a"))
    probes = marks.select("segment", F.col("line").alias("b"), F.col("pairs").alias("pairs_b"), F.col("probe").alias("probe_b"))
    near = F.expr(f"probe_a < probe_b and a <> b and bit_count(pairs_a ^ pairs_b) <= {4 * edits}")
    met = index.join(probes, "segment").where(near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    met = stored(met, "line-pairs")
    wanted = stored(met.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "lines-met")
    texts = stored(lines.join(wanted, "line", "left_semi").groupBy("line").agg(F.first("text").alias("text")), "line-texts")
    both = met.join(texts.select(F.col("line").alias("a"), F.col("text").alias("left")), "a").join(
        texts.select(F.col("line").alias("b"), F.col("text").alias("right")), "b"
    )
    return both.select("a", "b", "left", "right").mapInArrow(_verify(edits), "a long, b long")


def repeated_lines(documents: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """``(doc_id, no)`` of every line for which an equal or near one occurs earlier.

    Earlier means in a smaller ``doc_id`` or further up in the same text. All
    lines are judged on the input, not on what is left.
    """
    lines = corpus_lines(documents)
    place = F.struct("doc_id", "no")
    first = stored(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times")), "first-lines")
    pairs = stored(near_line_pairs(lines, edits, min_chars), "near-lines")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = first.select(F.col("line").alias("b"), F.col("first").alias("other"))
    earliest = both.join(others, "b").groupBy("a").agg(F.min("other").alias("other"))
    # Only lines that repeat in some way need a look at each of their places.
    known = first.join(earliest, first["line"] == earliest["a"], "left").where("times > 1 or other < first")
    known = known.select("line", "first", F.coalesce(F.col("other") < F.col("first"), F.lit(False)).alias("late"))
    places = lines.select("line", "doc_id", "no")
    return places.join(stored(known, "repeated-lines"), "line").where(F.col("late") | (F.col("first") < place)).select("doc_id", "no")


def remove_repeated_lines(documents: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, plus ``n_lines`` and ``n_removed``.

    Lines are split at ``\\n``. Lines under ``min_chars`` characters are repeats
    only if equal; blank lines always stay. ``n_lines`` counts lines that are not
    blank. A null text stays null with zero counts, a text whose lines all
    repeat becomes empty, and the other columns are kept, except any named
    ``n_lines`` or ``n_removed``.
    """
    place = unused_name(documents, "gone")
    gone = repeated_lines(documents.where("doc_id is not null"), edits, min_chars).groupBy("doc_id").agg(F.collect_set("no").alias(place))
    joined = documents.join(gone, "doc_id", "left")
    lines = F.split("text", "\n")
    kept = F.transform(
        F.array(lines),
        lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), place), lambda i: F.get(x, i)),
    )[0]
    cut = joined.withColumns({
        "n_lines": F.coalesce(F.size(F.filter(lines, lambda line: line.rlike(r"[^ \t\x0B\f\r]"))), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.size(place), F.lit(0)).cast("long"),
        "text": F.when(F.col(place).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
    })
    counts = ["n_lines", "n_removed"]
    return cut.select(*[f"`{c}`" for c in documents.columns if c.lower() not in counts], *counts)
