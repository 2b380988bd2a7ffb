import hashlib
import random
import re

from hashtide.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts: dict, window: int) -> dict:
    """Kept words per document, comparing every window with all earlier ones."""
    seen, kept = set(), {}
    for doc in sorted(texts):
        words = WORD.findall(texts[doc] or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return kept


def check(documents, window=20):
    texts = {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}
    got = {r["doc_id"]: r for r in remove_repeated_passages(documents, window).collect()}
    want = brute_force(texts, window)
    assert got.keys() == want.keys()
    for doc, (words, gone, text) in want.items():
        row = got[doc]
        assert (row["n_words"], row["n_removed"], row["text"]) == (words, gone, text), doc
        assert row["kept_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_equals_brute_force_on_a_corpus(documents):
    check(documents)


def test_passages_at_any_offset(spark):
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(33)]
    rows = []
    for doc in range(60):
        words = [f"u{rng.randrange(10**9)}" for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            start, end = sorted(rng.sample(range(34), 2))
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[start:end]
        rows.append((doc, " ".join(words)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    check(frame)
    for window in (2, 3, 4, 7, 11):
        check(frame, window)


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    assert remove_repeated_passages(no_documents).count() == 0
