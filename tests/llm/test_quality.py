import random
import re
import time
from collections import Counter

import numpy as np

from hashtide.llm import quality_outliers
from hashtide.llm.quality_outliers import judge_quality, keep_good_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def check_counts(documents):
    texts = dict(documents.select("doc_id", "text").collect())
    rows = judge_quality(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, r["doc_id"]
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["kept"] and r["base_failed"])


def test_counts_of_a_corpus(documents):
    check_counts(documents)


def test_odd_rows(odd_documents, no_documents):
    check_counts(odd_documents)
    assert judge_quality(no_documents).count() == 0
    kept = keep_good_documents(odd_documents)
    assert kept.columns == odd_documents.columns


def test_separates_labelled_documents(spark, small, documents):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    rows = judge_quality(documents).where("not base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    kept = {q: np.mean([r["kept"] for r in rows if r["quality"] == q]) for q in (0, 1)}
    # In groups of two to seven documents junk can be a third or more, and then is no outlier.
    assert kept[1] > 0.97 and kept[0] < 0.1, kept


def test_estimate_withstands_a_fifth_of_outliers(spark):
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1.0, 0.2, (400, 4)), rng.normal(9.0, 0.2, (100, 4))
    rows = [("a", *map(float, x)) for x in np.vstack([good, bad])]
    fitted = quality_outliers.fit_cohorts(spark.createDataFrame(rows, ["cohort", *quality_outliers.STATS])).first()
    assert all(abs(fitted[f"m{i}"] - 1.0) < 0.1 for i in range(4))


def test_symbol_junk_goes_and_prose_stays(spark):
    rng = random.Random(2)
    prose = lambda mark="": " ".join(f"{''.join(rng.choices('aeilnorst', k=rng.randint(2, 9)))}{mark}" for _ in range(200))
    rows = [(i, prose("###") if i % 10 == 0 else prose(), "en", "s") for i in range(200)]
    kept = {r["doc_id"] for r in keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {i for i in range(200) if i % 10}


def test_thin_symbol_junk_goes_and_a_few_symbols_stay(spark):
    rng = random.Random(3)
    prose = lambda every: " ".join("".join(rng.choices("aeilnorst", k=rng.randint(2, 9))) + "$" * (i % every == 0) for i in range(1, 201))
    rows = [(i, prose({0: 3, 1: 40}.get(i % 10, 1000)), "en", "s") for i in range(200)]
    kept = {r["doc_id"] for r in keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {i for i in range(200) if i % 10}


def test_long_runs_of_blanks_take_no_time(spark):
    blanks = " \t" * 500_000
    rows = [(1, f"a{blanks}b", "en", "s"), (2, blanks, "en", "s"), (3, f"{blanks}{'word ' * 60}{blanks}", "en", "s")]
    start = time.monotonic()
    check_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert time.monotonic() - start < 60


def plain_estimate(x, share=quality_outliers.CORE_SHARE):
    """Concentration steps over one group in memory: centre and covariance, floors included."""
    floors = np.array(list(quality_outliers.FLOORS.values()))
    inner = quality_outliers._chi_square_bound(1 - share, x.shape[1])
    scale = share / (1 - quality_outliers._chi_square_tail(inner, x.shape[1] + 2))
    nearest = lambda d: x[d <= np.sort(d)[int(np.ceil(share * len(d))) - 1]]
    low, middle, high = (np.sort(x, axis=0)[int(np.ceil(q * len(x))) - 1] for q in (0.25, 0.5, 0.75))
    core, before = nearest((((x - middle) / (high - low + floors)) ** 2).sum(axis=1)), np.inf
    while True:
        mean, cov = core.mean(axis=0), np.cov(core.T, bias=True) * scale + np.diag(floors**2)
        if before - np.linalg.slogdet(cov)[1] <= quality_outliers.SETTLED:
            return mean, cov
        before = np.linalg.slogdet(cov)[1]
        core = nearest(np.einsum("ij,jk,ik->i", x - mean, np.linalg.inv(cov), x - mean))


def test_estimates_equal_plain_concentration_steps(spark):
    rng = np.random.default_rng(6)
    groups = {f"g{k}": rng.normal(size=(150 + 60 * k, 4)) @ rng.normal(size=(4, 4)) + rng.normal(size=4) * 3 for k in range(6)}
    for x in groups.values():
        x[::7] += rng.normal(size=4) * 8
    rows = [(k, *map(float, v)) for k, x in groups.items() for v in x]
    fitted = quality_outliers.fit_cohorts(spark.createDataFrame(rows, ["cohort", *quality_outliers.STATS])).collect()
    assert {r["cohort"] for r in fitted} == groups.keys()
    for r in fitted:
        mean, cov = plain_estimate(groups[r["cohort"]])
        inverse = np.array([[r[f"w{i}{j}"] if j <= i else 0.0 for j in range(4)] for i in range(4)])
        assert np.allclose([r[f"m{i}"] for i in range(4)], mean) and np.allclose(inverse.T @ inverse, np.linalg.inv(cov))
