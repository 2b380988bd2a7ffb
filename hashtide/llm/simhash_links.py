"""SimHash near-duplicates, found through a popcount embedding of the fingerprints.

A fingerprint is cut into 32 segments of two bits, and each segment is mapped
to its number of set bits. The Manhattan distance of two such vectors is never
larger than the number of differing bits, so it is a cheap lower bound. The
vectors live on a grid: each half of 16 counts is one cell. With at most
``2 * r + 1`` differing bits, one of the halves differs by ``r`` at most, so
joining equal and neighbouring cells of either half loses no pair. Pairs found
this way are then checked on the full fingerprints.

Equal fingerprints are merged before the join, so a group of copies takes part
as a single row, and components are built over distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.checkpoints import stored
from hashtide.llm.wordarrays import utf8_buffer
from hashtide.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority vote over the bits of all shingle hashes; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(p, SEED) for p in parts), np.uint64)
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at : at + (1 << 16)]
        total += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_buffer(batch.column("text"))
            marks = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(marks, np.uint64).view(np.int64))], ["doc_id", "bits"]
            )

    return run


def simhash_fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: the 64-bit SimHash of each whole text as a signed long.

    A-Z is lower-cased; words are runs of characters other than ASCII white
    space; shingles are ``shingle`` words joined by one space, repeats
    included, hashed with XXH64. A shorter text is one shingle; a null, empty
    or blank text has the fingerprint zero.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_fingerprints(shingle), "doc_id long, bits long")


def _cells(bits: str, radius: int, probe: bool):
    """Grid cells of the two halves; a probe also visits each cell one step up in up to ``radius`` counts."""
    # Per two-bit segment: 0, 1 or 2 set bits, still two bits wide.
    upper, ones = f"shiftrightunsigned({bits}, 1)", "6148914691236517205L"
    counts = f"((({bits} ^ {upper}) & {ones}) | shiftleft({bits} & {upper} & {ones}, 1))"
    halves = []
    for no, half in enumerate((f"({counts} & 4294967295L)", f"shiftrightunsigned({counts}, 32)")):
        cells = f"array({half})"
        if probe and radius:
            up = f"transform(filter(sequence(0, 15), i -> (shiftrightunsigned({half}, 2 * i) & 3L) < 2), i -> {half} + shiftleft(1L, 2 * i))"
            cells = f"concat({cells}, {up})"
        halves.append(f"transform({cells}, c -> c * 2 + {no})")
    return F.expr(f"explode(concat({', '.join(halves)}))")


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints in ``bits`` that differ in 1 to ``max_bits`` (3 at most) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid of two halves finds up to three differing bits")
    radius = max_bits // 2
    # Of two counts one apart, the lower one reaches the higher by a step up, so stepping up is enough.
    index = fingerprints.select(F.col("bits").alias("a"), _cells("bits", radius, False).alias("cell"))
    probes = fingerprints.select(F.col("bits").alias("b"), _cells("bits", radius, True).alias("cell"))
    # The planner sizes both sides without their repeated cells, so it would take them for small enough to broadcast.
    near = index.join(probes.hint("merge"), "cell").where(F.expr(f"a <> b and bit_count(a ^ b) <= {max_bits}"))
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def simhash_groups(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document with its fingerprint and the group of near-duplicates it belongs to.

    Fingerprints that differ in ``max_bits`` bits or fewer are linked, and
    groups are the connected components. Returns ``doc_id``, ``fingerprint``
    (16 hex digits) and ``component_id``, the smallest ``doc_id`` of the group.
    A document that resembles no other is its own group. Texts without words
    share the fingerprint zero and are linked like any other. Rows without a
    ``doc_id`` are left out; other columns are ignored.
    """
    marks = stored(simhash_fingerprints(documents.where("doc_id is not null"), shingle), "fingerprints")
    distinct = marks.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    linked = connected_components(near_fingerprints(distinct.select("bits"), max_bits))
    linked = linked.select(F.col("node").alias("bits"), "component")
    # Name components by document, then give every fingerprint its component's name.
    named = distinct.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    names = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    table = stored(named.join(names, "component").select("bits", "component_id"), "fingerprint-groups")
    return marks.join(table, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The first document (smallest ``doc_id``) of every near-duplicate group, with all its columns."""
    groups = simhash_groups(documents, shingle, max_bits)
    keep = groups.where("doc_id = component_id").select("doc_id")
    return documents.join(keep, "doc_id", "left_semi")
