import re
from collections import Counter

import xxhash

from hashtide.llm.simhash_links import drop_near_duplicates, near_fingerprints, simhash_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check(documents, **options):
    marks = {r["doc_id"]: fingerprint(r["text"]) for r in documents.select("doc_id", "text").collect()}
    parent = {d: d for d in marks}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    docs = sorted(marks)
    for i, a in enumerate(docs):
        for b in docs[i + 1 :]:
            if (marks[a] ^ marks[b]).bit_count() <= 3:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_groups(documents).collect()}
    assert got == {d: (f"{marks[d]:016x}", root(d)) for d in marks}
    assert {r["doc_id"] for r in drop_near_duplicates(documents).collect()} == {d for d in marks if root(d) == d}


def test_equals_brute_force_on_a_corpus(documents):
    check(documents)


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    assert simhash_groups(no_documents).count() == 0


def test_every_close_pair_is_found_once(spark):
    base = 0x0123456789ABCDEF
    flips = [0, 1, 1 << 63, 3, 1 << 31 | 1 << 32, 7, 1 | 1 << 40 | 1 << 63, 15, 0xFF, 1 << 5 | 1 << 6 | 1 << 37]
    bits = [(base ^ f) - (1 << 64) * ((base ^ f) >> 63) for f in flips]
    want = {tuple(sorted((a, b))) for a in bits for b in bits if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    got = Counter((r["a"], r["b"]) for r in near_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits long")).collect())
    assert set(got) == want and set(got.values()) == {1}


def test_cells_are_not_broadcast(spark):
    near = near_fingerprints(spark.createDataFrame([(1,), (3,), (-1,)], "bits long"))
    assert [(r["a"], r["b"]) for r in near.collect()] == [(1, 3)]
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().executedPlan().toString()
