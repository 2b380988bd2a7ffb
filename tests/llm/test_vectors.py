import numpy as np
from hashtide.llm.vector_graph import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def exact(rows, query_ids, count):
    good = {i: np.array(v, np.float64) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in query_ids & good.keys():
        scores = [(-float(good[q] @ v), i) for i, v in good.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:count]]
    return out


def found(frame, condition, count):
    out = {}
    for r in nearest_vectors(frame, condition, count).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_on_a_corpus(spark, small):
    frame = spark.read.parquet(f"{small}/embeddings.parquet")
    rows = [tuple(r) for r in frame.select("vec_id", "embedding", "label").collect()]
    got, want = found(frame, "vec_id % 20 = 0", 20), exact(rows, {r[0] for r in rows if r[0] % 20 == 0}, 20)
    assert got.keys() == want.keys()
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in want]) >= 0.95


def test_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(np.float32(x)) for x in v] for v in rng.normal(size=(40, 6)) * rng.uniform(0.2, 3, (40, 1))]
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(100 + i, vectors[3], 0) for i in range(60)]
    rows += [(200, None, 0), (201, [0.0] * 6, 0), (202, [float("nan")] * 6, 0), (203, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (204, [float("inf")] * 6, 0), (205, [], 0)]
    got, want = found(spark.createDataFrame(rows, SCHEMA), "vec_id < 10 or vec_id >= 150", 5), exact(rows, {*range(10), *range(150, 206)}, 5)
    assert {q: [i for i, _ in r] for q, r in got.items()} == {q: [i for i, _ in r] for q, r in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-9 for q in want for a, b in zip(got[q], want[q]))


def test_few_and_no_vectors(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), "true").count() == 0
    assert nearest_vectors(spark.createDataFrame([(1, [1.0], 0)], SCHEMA), "true").count() == 0
    assert nearest_vectors(spark.createDataFrame([(1, [1.0], 0), (2, [2.0], 0)], SCHEMA), "true").count() == 2
