import hashlib
import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from hashtide.llm import byte_bpe

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizer files")


@pytest.fixture(scope="module")
def ranks():
    with open(byte_bpe.rank_path(), "rb") as lines:
        return byte_bpe.read_ranks(lines.readlines())


def test_equals_byte_level_bpe_and_round_trips(ranks):
    theirs = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours = byte_bpe.ByteBpe(ranks)
    rng = random.Random(5)
    texts = ["", " ", "a\x1cb\x85c  d", "<|endoftext|>", "▁x ▁", "x" * 3000, "don't  stop\n\n\n now ", "éé 東京タワー 🙂🙂"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0xD7FF)])) for _ in range(200)) for _ in range(300)]
    for text in texts:
        ids = ours.encode(text)
        assert list(memoryview(ids).cast("I")) == theirs.encode_ordinary(text), text[:80]
        assert ours.decode(ids) == text.encode()


def test_digests_of_a_corpus(documents, ranks):
    theirs = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(documents.select("doc_id", "text").collect())
    for row in byte_bpe.encoding_digests(documents).collect():
        ids = theirs.encode_ordinary(texts[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()


def test_ids_of_odd_rows(odd_documents, no_documents, ranks):
    theirs = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(odd_documents.select("doc_id", "text").collect())
    got = dict(byte_bpe.encode_documents(odd_documents).collect())
    assert got == {doc: theirs.encode_ordinary(text or "") for doc, text in texts.items()}
    assert byte_bpe.encode_documents(no_documents).count() == 0
    assert byte_bpe.encoding_digests(odd_documents.where(F.col("text").isNull())).first()["n_tokens"] == 0


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError):
        byte_bpe.serialise_model({b"a": 0, b"b": 2})
