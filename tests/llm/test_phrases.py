import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hashtide.llm import phrases
from hashtide.llm.phrases import collocations


def brute_force(rows, min_count=10, max_words=3, cover=50, best=2000):
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, max_words + 1):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    covered = set()
    for (lang, words), longer in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                if 100 * longer >= cover * counts[lang, words[i : i + size]]:
                    covered.add((lang, words[i : i + size]))
    out = defaultdict(list)
    for (lang, words), a in candidates.items():
        if (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1000000 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
            out[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {
        (lang, rank, p.decode(), -a, l, r, n[lang], -score)
        for lang, found in out.items() for rank, (score, a, p, l, r) in enumerate(sorted(found)[:best], 1)
    }


def check(frame, **settings):
    want = brute_force([(r["lang"], r["text"]) for r in frame.select("lang", "text").collect()], **settings)
    got = collocations(frame, **{{"cover": "cover_percent"}.get(k, k): v for k, v in settings.items()}).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    return want


def test_equals_brute_force_on_a_corpus(documents):
    assert check(documents)


def test_longer_phrases_and_few_results(documents):
    some = documents.where("doc_id % 4 = 0")
    assert check(some, min_count=4, max_words=4, cover=80, best=7)


def test_odd_texts(odd_documents, no_documents):
    assert collocations(no_documents).count() == 0
    assert check(odd_documents, min_count=2)
    # Made-up rows: breaks inside phrases, capitals, other white space and one word without end.
    texts = ["New York, new york! NEW  york\tnew\x0byork", "a b\nc a b c", "É é a", ",,;", "x" * 100_000, "go " * 50_000, "new york. a b c"] * 2
    check(odd_documents.sparkSession.createDataFrame([("en", t) for t in texts] + [(None, "a b c a b c")], "lang string, text string"), min_count=2)


def test_equal_passages_give_equal_chunks(spark, documents):
    text = " ".join(r["text"] for r in documents.where("text is not null").limit(20).collect())
    rows = [("en", f"start{i} " * (i + 1) + text + f" end{i}" * (i + 1)) for i in range(8)]
    frame = spark.createDataFrame(rows, "lang string, text string")
    chunks = frame.mapInArrow(phrases._chunks(2, phrases.CHUNK_WORDS), "lang string, chunk string")
    every, distinct = chunks.count(), chunks.distinct().count()
    assert distinct < every / 8 + 40 and every > len(text.split()) / phrases.CHUNK_WORDS


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 3_037_000_501, 3_037_000_507, 9_037_000_511
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(F.expr(phrases.SCORE)).first()
    assert row[0] == math.floor(1000000 * a * a // (l * r))
