"""Find collocations: phrases whose words occur together far more often than apart.

Counting all phrases of a corpus repeats the same work wherever texts repeat.
So texts are first parsed into overlapping chunks that end where a pair of
words has a certain hash. Where chunks end depends on the words alone, so equal
passages give equal chunks wherever they stand. Only distinct chunks are then
searched for phrases, each weighted by its number of occurrences. Neighbouring
chunks share as many words as a phrase can reach over; a phrase belongs to the
chunk in which it starts before these, so it is counted once.

A phrase can only be frequent if its parts are. Long phrases are therefore
counted only where both of their shorter parts are marked in a bit table of
frequent phrases. The table has a fixed size. Its marks may be wrong for rare
phrases, which are counted in vain, but never for frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.checkpoints import stored
from hashtide.llm.wordarrays import WordHasher, bounded_batches, utf8_buffer

MIN_COUNT = 10
MAX_WORDS = 3
# A longer phrase this often in place of a shorter one (in percent) replaces it.
COVER_PERCENT = 50
BEST = 2000
# Words of a chunk on average.
CHUNK_WORDS = 32
BREAKS = b".,;:!?\n\x0b\x0c\r"
# Bits of the table of frequent phrases.
TABLE_BITS = 1 << 25
# Bytes of text worked on at a time, and phrases spelled out at a time. Working memory is some forty times the text.
TEXT_BYTES = 1 << 21
SPELLED = 1 << 20
# Counts are below 10^16, so no product passes 38 digits.
SCORE = "cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * 1000000bd div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
# Sub-groups in which the phrases of a language are ranked first.
RANK_SALTS = 64


class Words:
    """Words of a batch of texts, lower-cased (A to Z), joined by blanks, or by line feeds where a piece of text ends."""

    def __init__(self, column: pa.Array):
        data, offsets = utf8_buffer(column)
        data = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
        stop = np.isin(data, np.frombuffer(BREAKS, np.uint8))
        blank = stop | (data == 32) | (data == 9)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        inside = np.concatenate([[False], ~blank, [False]])
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.first = np.searchsorted(starts, offsets)
        stops = np.concatenate([[0], np.cumsum(stop)])
        # Whether a piece ends after each word; it does where a text ends.
        self.last = np.ones(len(starts), bool)
        self.last[:-1] = stops[starts[1:]] > stops[ends[:-1]]
        self.last[self.first[1:][self.first[1:] > 0] - 1] = True
        self.data, offsets = gather(data, starts, ends, 1)
        self.starts, self.ends = offsets[:-1], offsets[1:] - 1
        self.data[self.ends] = np.where(self.last, 10, 32)


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, room: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``data`` one after another, each followed by ``room`` free bytes, and their offsets."""
    sizes = ends - starts + room
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return data[np.minimum(at, max(len(data) - 1, 0))], offsets


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data, offsets = gather(data, starts, ends)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def _chunks(overlap: int, every: int):
    """Parser of texts into chunks that share ``overlap`` words; the last one of a text ends in a line feed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in bounded_batches(batches, "text", TEXT_BYTES):
            words = Words(batch.column("text"))
            count = len(words.starts)
            if not count:
                continue
            text = np.searchsorted(words.first, np.arange(count), "right") - 1
            hashes = hasher.windows(hasher.words(words.data, words.starts, words.ends), overlap)
            cut = np.zeros(count, bool)
            cut[: len(hashes)] = hashes % np.uint64(every) == 0
            # A chunk must not reach into the next text.
            cut &= np.arange(count) + overlap < words.first[text + 1]
            cut[words.first[:-1][words.first[:-1] < words.first[1:]]] = True
            begin = np.flatnonzero(cut)
            after = np.append(begin[1:], count)
            final = after == words.first[text[begin] + 1]
            ends = np.where(final, words.ends[after - 1] + 1, words.ends[np.minimum(after + overlap, count) - 1])
            chunks = _strings(words.data, words.starts[begin], ends)
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(text[begin])), chunks], ["lang", "chunk"])

    return run


def _phrase_hashes(hasher: WordHasher, words: Words, langs: np.ndarray, size: int) -> np.ndarray:
    """Places in the bit table of the phrases of ``size`` words that start at each word."""
    own = hasher.words(words.data, words.starts, words.ends)
    out = np.zeros(len(own), np.uint64)
    found = hasher.windows(own, size)
    out[: len(found)] = found
    return (out ^ langs) % np.uint64(TABLE_BITS)


def _lang_hashes(hasher: WordHasher, langs: pa.Array) -> np.ndarray:
    data, offsets = utf8_buffer(langs)
    return hasher.words(data, offsets[:-1], offsets[1:]) if len(data) else np.zeros(len(langs), np.uint64)


def _count(size: int, overlap: int, frequent):
    """Counter of the phrases of ``size`` words in distinct chunks; ``frequent`` is the shared bit table for their parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        table = None if frequent is None else frequent.value
        for batch in bounded_batches(batches, "chunk", TEXT_BYTES):
            words = Words(batch.column("chunk"))
            count = len(words.starts)
            if not count:
                continue
            text = np.searchsorted(words.first, np.arange(count), "right") - 1
            times = batch.column("times").to_numpy()
            # The last chunk of a text ends in a line feed; in others the shared words at the end start no phrase.
            data, offsets = utf8_buffer(batch.column("chunk"))
            shared = np.where(data[offsets[1:] - 1] == 10, 0, overlap)
            own = np.arange(count) < (words.first[1:] - shared)[text]
            langs = _lang_hashes(hasher, batch.column("lang"))[text]
            ended = np.concatenate([[0], np.cumsum(words.last)])
            found = []
            start = np.flatnonzero(own[: max(count - size + 1, 0)])
            start = start[ended[start + size - 1] == ended[start]]
            if table is not None:
                place = _phrase_hashes(hasher, words, langs, size - 1)
                marked = lambda p: table[(p >> np.uint64(3)).astype(np.int64)] >> (p & np.uint64(7)).astype(np.uint8) & 1 == 1
                start = start[marked(place[start]) & marked(place[start + 1])]
            for at in range(0, len(start), SPELLED):
                s = start[at : at + SPELLED]
                phrases = _strings(words.data, words.starts[s], words.ends[s + size - 1])
                found.append(pa.table([batch.column("lang").take(pa.array(text[s])), phrases, pa.array(times[text[s]])], ["lang", "phrase", "times"]))
            if found:
                summed = pa.concat_tables(found).group_by(["lang", "phrase"]).aggregate([("times", "sum")])
                yield from summed.select(["lang", "phrase", "times_sum"]).rename_columns(["lang", "phrase", "times"]).to_batches()

    return run


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """Bits for the hashes of ``phrases`` (``lang``, ``phrase``), joined on executors."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            if len(batch):
                words = Words(batch.column("phrase"))
                size = int(words.first[1])
                langs = np.repeat(_lang_hashes(hasher, batch.column("lang")), size)
                bits = _phrase_hashes(hasher, words, langs, size)[::size]
                yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).astype(np.int32)), pa.array((bits & np.uint64(63)).astype(np.int32))], ["cell", "bit"])

    cells = phrases.select("lang", "phrase").mapInArrow(place, "cell int, bit int").groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    table = np.zeros(TABLE_BITS // 64, np.int64)
    found = cells.toArrow()
    table[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint8)


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times or more, and the number of words, per language.

    Returns ``(lang, size, phrase, a)`` and ``(lang, n)``. A piece of text ends at
    ``. , ; : ! ?`` and line ends, and no phrase reaches over that.
    """
    overlap = max(max_words - 1, 1)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_chunks(overlap, CHUNK_WORDS), "lang string, chunk string")
    chunks = stored(chunks.groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("times")), "distinct-chunks")

    def counted(size: int, frequent=None) -> DataFrame:
        found = chunks.mapInArrow(_count(size, overlap, frequent), "lang string, phrase string, times long")
        # Summed per batch already. Most phrases are rare, so a second sum before the shuffle would cost more than it saves.
        found = found.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("times").alias("a"))
        return found.select("lang", F.lit(size).alias("size"), "phrase", "a")

    words = stored(counted(1), "word-counts")
    levels = [words.where(F.col("a") >= min_count)]
    for size in range(2, max_words + 1):
        shared = documents.sparkSession.sparkContext.broadcast(_bit_table(levels[-1]))
        levels.append(stored(counted(size, shared).where(F.col("a") >= min_count), "frequent-phrases"))
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return every, words.groupBy("lang").agg(F.sum("a").alias("n"))


def collocations(
    documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, cover_percent: int = COVER_PERCENT, best: int = BEST,
) -> DataFrame:
    """The ``best`` phrases of two to ``max_words`` words per language, by how strongly their parts belong together.

    A phrase found ``a`` times scores ``1000000 * a * a / (l * r)``, rounded
    down, where ``l`` and ``r`` count its parts before and after a cut; the cut
    with the lowest score is taken. A phrase is left out if a longer one with
    it inside occurs at least ``cover_percent`` as often. Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and
    ``score``. Null and empty texts hold no phrases; a null language is ``und``;
    repeated rows count again.
    """
    counts, totals = frequent_phrases(documents, min_count, max_words)
    phrases = counts.where("size > 1").select("lang", "size", "phrase", "a", F.split("phrase", " ").alias("w"))
    joined = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "size", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr(SCORE))
    scored = cuts.groupBy("lang", "size", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(w, i, m), ' '))))")
    covers = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    covers = covers.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = scored.join(covers, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("a") * cover_percent)
    left = left.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # Ranked within parts of a language first, so that no task has to sort all phrases of a common language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salt = F.pmod(F.xxhash64("phrase"), F.lit(RANK_SALTS))
    left = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", salt).orderBy(*order))).where(F.col("rank") <= best)
    left = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return left.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
