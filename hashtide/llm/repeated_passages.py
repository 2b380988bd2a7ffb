"""Remove passages that already occur earlier in the corpus, found by fixed-block anchors.

A passage repeats if a window of ``window`` words also starts earlier (in a
smaller ``doc_id``, or earlier in the same text). Every text is cut into
non-overlapping reference blocks of half a window, so a repeated window holds
a whole block of its own text, and that block's words occur a second time.
Three steps follow from this:

1. *Index and probe.* Blocks are indexed by hash, and the hashes of every
   rolling block-sized window probe them. A block is an anchor if its words
   occur anywhere else.
2. *Extend.* Windows whose blocks are all anchors are compared by two hashes of
   their words, 72 bits together, and those that start earlier elsewhere are found. Overlapping
   ones join to maximal exact repeats.
3. *Cut.* Words covered by a repeat are removed from the text.

Rolling hashes are the bulk of the data (one per word). They travel as sorted,
packed arrays, one per task and hash range, without positions: a probe only has
to say that its words exist. Both exchanges carry each hash once per task,
however often it occurs there, so a passage that fills a third of the corpus
costs no more than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.llm.wordarrays import WordHasher, bounded_batches, find_words, utf8_buffer

WINDOW = 20
# Words whose hashes are sorted and packed together.
PACK_WORDS = 1 << 22
# Bits of a probe within its hash range. Few enough that sorted probes lie close together and pack
# into two bytes; a false anchor only means that a few windows are compared in vain.
PROBE_BITS = 30
# Multiplier of the second hash of a window, of which one byte is kept: each costs a tenth of the input in shuffles.
CHECK_BASE = 0xC2B2AE3D27D4EB4F
# In place of that hash: the window is known to start earlier elsewhere.
LATER = -1

_PROBES = "bucket int, probes binary, block_hash binary, block_doc binary, block_no binary, known binary"


def _slices(batches: Iterator[pa.RecordBatch], hasher: WordHasher):
    """Word hashes of each batch: ``(batch, data, starts, ends, first, words)``."""
    for batch in bounded_batches(batches, "text"):
        data, offsets = utf8_buffer(batch.column("text"))
        starts, ends, first = find_words(data, offsets)
        yield batch, data, starts, ends, first, hasher.words(data, starts, ends)


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second bytes, and so on: zeros then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.array(np.frombuffer(planes, np.uint8).reshape(size, -1).T, order="C").view(kind).ravel()


def _block(window: int) -> int:
    return (window + 1) // 2


def _probe(window: int, buckets: int):
    block = _block(window)
    width = -(-(1 << 64) // buckets)  # each bucket owns one range of hashes
    scale = np.uint64(max(1, -(-width // (1 << PROBE_BITS))))

    def packed(rolling: list, hashes: list, docs: list, numbers: list) -> pa.RecordBatch:
        every = np.sort(np.concatenate(rolling))
        new = np.ones(len(every), bool)
        new[1:] = every[1:] != every[:-1]
        at = np.flatnonzero(new)
        distinct, times = every[at], np.diff(at, append=len(every))
        h, doc, no = np.concatenate(hashes), np.concatenate(docs), np.concatenate(numbers)
        order = np.argsort(h)
        h, doc, no = h[order], doc[order], no[order]
        known = times[np.searchsorted(distinct, h)] > 1
        lows = np.array([b * width for b in range(buckets)], np.uint64)
        cut, cut_blocks = np.append(np.searchsorted(distinct, lows), len(distinct)), np.append(np.searchsorted(h, lows), len(h))
        rows = []
        for b, low in enumerate(lows):
            p, q = slice(cut[b], cut[b + 1]), slice(cut_blocks[b], cut_blocks[b + 1])
            if p.stop > p.start:
                steps = np.diff(((distinct[p] - low) // scale).astype(np.uint32), prepend=np.uint32(0))
                marks = ((h[q] - low) // scale).astype(np.uint32)
                rows.append((b, *map(_planes, (steps, marks, doc[q], no[q].astype(np.int32), known[q]))))
        kinds = [pa.int32(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [f.split()[0] for f in _PROBES.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0
        for batch, _, _, _, first, words in _slices(batches, hasher):
            counts = np.diff(first)
            text = np.repeat(np.arange(len(counts)), counts)
            rolling = hasher.windows(words, block)
            text, place = text[: len(rolling)], np.arange(len(rolling)) - first[text[: len(rolling)]]
            inside = place + block <= counts[text]
            anchor = inside & (place % block == 0)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            held.append((rolling[inside], rolling[anchor], ids[text[anchor]], place[anchor] // block))
            size += len(rolling)
            if size >= PACK_WORDS:
                if any(len(x[0]) for x in held):
                    yield packed(*zip(*held))
                held, size = [], 0
        if any(len(x[0]) for x in held):
            yield packed(*zip(*held))

    return run


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each hash range whose words occur a second time, in the same task's texts or another's."""
    held: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            held.setdefault(row["bucket"], []).append(row)
    for rows in held.values():
        every = np.sort(np.concatenate([np.cumsum(_numbers(r["probes"], np.uint32), dtype=np.uint32) for r in rows]))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        for r in rows:
            h, hit = _numbers(r["block_hash"], np.uint32), _numbers(r["known"], bool)
            if len(shared):
                hit |= shared[np.minimum(np.searchsorted(shared, h), len(shared) - 1)] == h
            if hit.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_numbers(r["block_doc"], np.int64)[hit]), pa.array(_numbers(r["block_no"], np.int32)[hit])],
                    ["doc_id", "block"],
                )


def _extend(window: int):
    """Windows of anchors only: the first of each kind in a task's batch, and those known to come later."""
    block = _block(window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch, _, _, _, first, words in _slices(batches, hasher):
            rolling = hasher.windows(words, window)
            anchors = batch.column("anchors")
            text = np.repeat(np.arange(len(batch)), np.diff(anchors.offsets.to_numpy()))
            inside = np.zeros(len(words) + 1, np.int32)
            inside[1 + (first[text] + anchors.flatten().to_numpy().astype(np.int64) * block)[:, None] + np.arange(block)] = 1
            inside = np.cumsum(inside, dtype=np.int32)
            text = np.repeat(np.arange(len(batch), dtype=np.int32), np.diff(first))[: len(rolling)]
            at = np.flatnonzero(np.arange(window, len(rolling) + window) <= first[1:][text])
            text = text[at]
            place = at - first[text]
            low, high = -(-place // block) * block, (place + window) // block * block
            some = inside[first[text] + high] - inside[first[text] + low] == high - low
            at, text, place = at[some], text[some], place[some].astype(np.int32)
            h, ids = rolling[at].view(np.int64), batch.column("doc_id").to_numpy()[text]
            check = (hasher.windows(words, window, CHECK_BASE)[at] >> np.uint64(56)).astype(np.int32)
            order = np.lexsort((place, ids, check, h))
            h, check, ids, place = h[order], check[order], ids[order], place[order]
            later = np.zeros(len(h), bool)
            later[1:] = (h[1:] == h[:-1]) & (check[1:] == check[:-1])
            # A window known to come later needs no comparison; its document spreads such rows.
            h, check = np.where(later, ids, h), np.where(later, np.int32(LATER), check)
            yield pa.RecordBatch.from_arrays([pa.array(check), pa.array(h), pa.array(ids), pa.array(place)], ["check", "h", "doc_id", "start"])

    return run


def _cut(window: int, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            data, offsets = utf8_buffer(batch.column("text"))
            starts, ends, first = find_words(data, offsets)
            repeats = batch.column("repeats")
            text = np.repeat(np.arange(len(batch)), np.diff(repeats.offsets.to_numpy()))
            at = first[text] + repeats.flatten().to_numpy()
            # Raise a counter where a repeated window starts, lower it where it ends.
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, at, 1)
            np.add.at(depth, at + window, -1)
            gone = np.cumsum(depth[:-1]) > 0
            raw, kept, removed = data.tobytes(), [], []
            for i in range(len(batch)):
                a, b = first[i], first[i + 1]
                left = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([raw[s:e] for s, e in zip(starts[left].tolist(), ends[left].tolist())]))
                removed.append(b - a - len(left))
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(np.diff(first), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            }
            if keep_text:
                columns["text"] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def repeated_windows(documents: DataFrame, window: int = WINDOW, ranges: int = 1) -> DataFrame:
    """``(doc_id, start)`` of every window of words that also starts earlier in the corpus."""
    if window < 2:
        raise ValueError("a window needs two words or more")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), ranges)
    probes = texts.mapInArrow(_probe(window, buckets), _PROBES)
    anchors = probes.repartition(buckets, "bucket").mapInArrow(_anchors, "doc_id long, block int")
    anchored = texts.join(anchors.groupBy("doc_id").agg(F.collect_list("block").alias("anchors")), "doc_id")
    windows = anchored.mapInArrow(_extend(window), "check int, h long, doc_id long, start int")
    place = F.struct("doc_id", "start")
    earliest = F.min(place).over(Window.partitionBy("check", "h"))
    return windows.withColumn("earliest", earliest).where((F.col("check") == LATER) | (F.col("earliest") < place)).select("doc_id", "start")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, keep_text: bool = True, ranges: int = 1) -> DataFrame:
    """Each document with the words left after cutting repeated passages.

    ``documents`` needs a unique ``doc_id`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``n_words`` (before), ``n_removed``,
    ``kept_sha256`` (of the kept words joined by one space) and, on request,
    that ``text``. Whether a window repeats is judged on the input, not on what
    is left. A null or blank text has no words and keeps none; rows without a
    ``doc_id`` are left out, since nothing could order them.

    A task holds the hashes of one range, four bytes a word. There are at least
    as many ranges as shuffle partitions; ask for more ``ranges`` if that leaves
    over 500 MB of text to each.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    repeats = repeated_windows(texts, window, ranges).groupBy("doc_id").agg(F.collect_list("start").alias("repeats"))
    joined = texts.join(repeats, "doc_id", "left").select("doc_id", "text", F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats"))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * keep_text
    return joined.mapInArrow(_cut(window, keep_text), schema)
