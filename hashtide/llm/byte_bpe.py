"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists byte strings by merge priority. Its entries are serialised as
the pieces of a sentencepiece BPE model: every byte is mapped to one character,
a piece's score is its negative rank, and normalisation is the identity. Merges
then happen in rank order, as in byte-level BPE. Texts are split by a pattern,
each match is encoded on its own, and ids are decoded by the inverse mapping.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens remembered per task; when full, the memory starts afresh.
REMEMBERED = 1 << 19
# Byte b is written as this character plus b, clear of white space and sentencepiece's own marks.
FIRST_CHARACTER = 0x4E00


def read_ranks(lines: list[bytes]) -> dict[bytes, int]:
    """Byte strings and ranks from the lines of a rank file (base64, blank, rank)."""
    pairs = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(number: int, value: bytes | int) -> bytes:
    """One protocol-buffer field: a varint for a number, else length-delimited."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def as_characters(raw: bytes) -> str:
    return "".join([chr(FIRST_CHARACTER + b) for b in raw])


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks plus one; id 0 is the unknown piece."""
    ordered = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in ordered] != list(range(len(ordered))):
        raise ValueError("ranks must run from 0 without gaps")
    piece = lambda text, score, kind: _field(1, _field(1, text) + _varint(2 << 3 | 5) + struct.pack("<f", score) + _field(3, kind))
    pieces = [piece(b"<unk>", 0.0, 2)]
    pieces += [piece(as_characters(token).encode(), -float(rank), 1) for rank, token in enumerate(ordered)]
    # Trainer: model type BPE. Normaliser: identity, no added or removed blanks.
    trainer = _field(2, _field(3, 2))
    normaliser = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + trainer + normaliser


class ByteBpe:
    """Encodes texts to ids (packed as little-endian unsigned 32-bit) and back to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.split = regex.compile(pattern).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(ranks))
        self.tokens = sorted(ranks, key=ranks.get)
        self.single = {}
        for token, rank in ranks.items():  # a pre-token that is a token needs no merging
            try:
                self.single[token.decode()] = struct.pack("<I", rank)
            except UnicodeDecodeError:
                pass
        self.seen = dict(self.single)

    def encode(self, text: str) -> bytes:
        parts = self.split(text)
        new = [p for p in set(parts) if p not in self.seen]
        if new:
            if len(self.seen) + len(new) > REMEMBERED + len(self.single):
                self.seen = dict(self.single)
                new = [p for p in set(parts) if p not in self.seen]
            for part, ids in zip(new, self.model.encode([as_characters(p.encode()) for p in new], num_threads=1)):
                self.seen[part] = struct.pack(f"<{len(ids)}I", *[i - 1 for i in ids])
        return b"".join(map(self.seen.__getitem__, parts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def _ranks(spark: SparkSession, path: str) -> Broadcast:
    """The lines of the rank file, sent to every executor; a vocabulary takes about a megabyte."""
    with open(path, "rb") as lines:
        return spark.sparkContext.broadcast(lines.readlines())


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of each whole text; a null text encodes to no ids.

    Special tokens are not recognised: their names are ordinary text. Other
    columns are dropped, and rows are kept one for one.
    """
    lines = _ranks(documents.sparkSession, path or rank_path())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(read_ranks(lines.value))
        for batch in batches:
            packed = [coder.encode(t or "") for t in batch.column("text").to_pylist()]
            lengths = pa.array([0, *[len(p) // 4 for p in packed]], pa.int32())
            offsets = pa.compute.cumulative_sum(lengths)
            values = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(), [None, pa.py_buffer(b"".join(packed))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values)], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def encoding_digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Per document ``n_tokens`` and SHA-256 digests of its ids and of the bytes they decode to.

    Ids are digested as little-endian unsigned 32-bit integers. Equal
    ``decoded_sha256`` and digest of the text's UTF-8 bytes prove the round trip.
    """
    lines = _ranks(documents.sparkSession, path or rank_path())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(read_ranks(lines.value))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = coder.encode(text.as_py() or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
            counts, ids, texts = zip(*rows) if rows else ((), (), ())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
