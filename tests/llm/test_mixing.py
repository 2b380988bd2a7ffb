import math
from collections import Counter, defaultdict

from hashtide.llm.source_mixing import exponent_for_entropy, mix_sources, mixed_documents


def sources(spark):
    rows, doc = [], 0
    for source, docs in (("web", 3000), ("books", 700), ("code", 300), (None, 500)):
        for _ in range(docs):
            rows.append((doc, source, "word " * (5 + doc % 11)))
            doc += 1
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_every_document_is_used_and_small_sources_repeat_up_to_the_limit(spark):
    documents = sources(spark)
    plan = mix_sources(documents, max_repeats=3.0).collect()
    size = Counter()
    for r in documents.collect():
        size[r["source"]] += len(r["text"].split())
    used = Counter()
    for r in plan:
        used[r["source"]] += r["tokens"]
    assert {r["doc_id"] for r in plan} == set(range(4500))
    passes = {s: used[s] / size[s] for s in size}
    assert passes["web"] == 1 and abs(passes["code"] - 3) < 0.02
    # All shares are raised to one exponent.
    power = 1 - math.log(3) / math.log(size["web"] / size["code"])
    for s in size:
        assert abs(passes[s] - (size["web"] / size[s]) ** (1 - power)) < 0.02
    assert all(0 <= r["at"] < 1 for r in plan)
    # Any stretch of the plan holds the same mixture.
    half = Counter()
    for r in plan:
        half[r["source"]] += r["tokens"] * (r["at"] < 0.5)
    assert all(abs(half[s] / used[s] - 0.5) < 0.02 for s in size)


def test_entropy_and_budget(spark):
    shares = spark.createDataFrame([("a", 0.7), ("b", 0.2), ("c", 0.1)], "pool string, share double")
    x = exponent_for_entropy(shares, 1.0)
    raised = [p**x for p in (0.7, 0.2, 0.1)]
    assert abs(-sum(r / sum(raised) * math.log(r / sum(raised)) for r in raised) - 1.0) < 1e-6
    plan = mix_sources(sources(spark), entropy=1.2, max_repeats=None, budget=20_000).collect()
    assert abs(sum(r["tokens"] for r in plan) - 20_000) < 200


def test_odd_rows(odd_documents, no_documents):
    mixed = mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    uses = defaultdict(int)
    for r in mixed.collect():
        uses[r["doc_id"]] += 1
    assert uses.keys() == {r["doc_id"] for r in odd_documents.collect()}
    assert mix_sources(no_documents).count() == 0


def test_columns_named_like_helpers_survive(spark):
    documents = spark.createDataFrame([(1, "a b", "x", 7, 8)], "doc_id long, text string, source string, uses int, use int")
    assert [tuple(r) for r in mixed_documents(documents).collect()] == [(1, "a b", "x", 7, 8)]
