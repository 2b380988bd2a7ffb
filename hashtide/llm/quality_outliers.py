"""Reject low-quality documents as robust multivariate outliers of their language and source.

Four statistics of each text (word length, shares of symbols, of repeated
lines and of words in repeated phrases) are transformed to comparable scales.
Per language and source, their centre and covariance are estimated by minimum
covariance determinant: the half to three quarters of documents that lie
closest together decide, so junk cannot shift the estimate that judges it.
Documents beyond a chi-square bound of the squared Mahalanobis distance go.

Everything is DataFrame and SQL functions. Text statistics stay inside the row
(no shuffle of words), and estimates are sums per group with a map-side part.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtide.checkpoints import stored

BLANKS = r" \t\n\x0B\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Share of a group's documents that the estimate rests on.
CORE_SHARE = 0.75
# Chance of rejecting an ordinary document if its statistics were normal. Real ones have longer tails: about 1 in 200 goes.
TAIL = 1e-7
# Standard deviations below which a statistic is not judged more finely, in transformed units.
# Among documents without symbols, one with more than about 3.5 % symbols goes.
FLOORS = {"length": 0.05, "symbols": 0.03, "lines": 0.1, "phrases": 0.1}
STATS = list(FLOORS)
COHORT_FILES = 4
# A group's estimate has settled when a step lowers the logarithm of its determinant by no more than this.
SETTLED = 1e-3


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeats(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the same text."""

    def covered(phrases: Column) -> Column:
        placed = F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        starts = lambda s: F.transform(again(s), lambda x: x["i"])
        spread = lambda p: F.concat(p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2))
        count = _let(placed, lambda s: _let(starts(s), lambda p: F.size(F.array_distinct(spread(p)))))
        return F.when(F.size(F.array_distinct(phrases)) == F.size(phrases), 0).otherwise(count)

    hashes = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    )
    return F.when(F.size(words) < 4, 0).otherwise(_let(hashes(words), covered))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeated lines and words in repeated phrases.

    A null text counts as empty: all counts are zero and the base rules fail.
    Keeps ``doc_id``, ``lang`` and ``source``.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{BLANKS}]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    counts = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _words_in_repeats(w).cast("long").alias("n_repeat_words"),
        ),
    )
    return (
        documents.select(
            "doc_id", "lang", "source", counts.alias("c"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _let(lines, F.size).alias("n_lines"),
        )
        .select("doc_id", "lang", "source", "c.*", "n_symbols", "n_dup_lines", "n_lines")
        .withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))
    )


def _chi_square_tail(x: float, freedom: int) -> float:
    """Upper tail of the chi-square distribution, for an even number of degrees of freedom."""
    return math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def _chi_square_bound(tail: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square_tail(middle, freedom) > tail else (low, middle)
    return high


def _moments(core: DataFrame, scale: float) -> DataFrame:
    """Per group: centre ``m`` and the inverse Cholesky factor ``w`` of the covariance, plus its log-determinant.

    ``scale`` corrects for the core being the closest part of its group. The
    floors are added to the variances, so a statistic that never varies is fine.
    """
    pairs = [(i, j) for i in range(len(STATS)) for j in range(i + 1)]
    table = core.groupBy("cohort").agg(
        *[F.avg(s).alias(f"m{i}") for i, s in enumerate(STATS)],
        *[F.covar_pop(STATS[i], STATS[j]).alias(f"c{i}{j}") for i, j in pairs],
    )
    table = table.withColumns(
        {f"c{i}{j}": F.col(f"c{i}{j}") * scale + (FLOORS[STATS[i]] ** 2 if i == j else 0.0) for i, j in pairs}
    )
    for i, j in pairs:  # rows of the factor, then of its inverse
        rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        table = table.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l{j}{j}"))
    for i, j in pairs:
        if i == j:
            table = table.withColumn(f"w{i}{i}", 1 / F.col(f"l{i}{i}"))
    for gap in range(1, len(STATS)):
        for i in range(gap, len(STATS)):
            j = i - gap
            done = sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            table = table.withColumn(f"w{i}{j}", -done / F.col(f"l{i}{i}"))
    spread = sum((F.log(f"l{i}{i}") for i in range(len(STATS))), F.lit(0.0))
    return table.select("cohort", *[f"m{i}" for i in range(len(STATS))], *[f"w{i}{j}" for i, j in pairs], (2 * spread).alias("log_det"))


def _distance() -> Column:
    """Squared Mahalanobis distance of the row's statistics under the joined ``_moments``."""
    parts = [
        F.pow(sum((F.col(f"w{i}{j}") * (F.col(STATS[j]) - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)), 2.0)
        for i in range(len(STATS))
    ]
    return sum(parts[1:], parts[0])


def _per_cohort(table: DataFrame, name: str) -> DataFrame:
    """A table with one row per group, stored in a few files, so that its size on disk tells how small it is."""
    return stored(table.coalesce(COHORT_FILES), name)


def _core(measured: DataFrame, core_share: float) -> DataFrame:
    """The closest ``core_share`` of each group by the column ``d``."""
    cuts = _per_cohort(measured.groupBy("cohort").agg(F.percentile_approx("d", core_share, 2000).alias("cut")), "cohort-cuts")
    return measured.join(cuts, "cohort").where("d <= cut")


def fit_cohorts(vectors: DataFrame, core_share: float = CORE_SHARE) -> DataFrame:
    """Minimum-covariance-determinant estimates per ``cohort`` of the columns in ``STATS``.

    Starts from the documents nearest to the medians, then repeats
    concentration steps: estimate from the core, take the closest documents as
    the new core. The determinant falls with each step, and a group is done when
    its own stops falling. The work per step is two sums per group, whatever its size.
    Tables per group are stored before they are joined: Spark then knows their
    size and broadcasts them if they are small, so no group's rows have to meet
    in one task.
    """
    freedom = len(STATS)
    inner = _chi_square_bound(1 - core_share, freedom)
    scale = core_share / (1 - _chi_square_tail(inner, freedom + 2))
    quartiles = vectors.groupBy("cohort").agg(*[F.percentile_approx(s, [0.25, 0.5, 0.75], 2000).alias(f"q_{s}") for s in STATS])
    quartiles = _per_cohort(quartiles, "cohort-quartiles")
    off = lambda s: (F.col(s) - F.col(f"q_{s}")[1]) / (F.col(f"q_{s}")[2] - F.col(f"q_{s}")[0] + FLOORS[s])
    start = vectors.join(quartiles, "cohort").withColumn("d", sum((F.pow(off(s), 2.0) for s in STATS), F.lit(0.0)))
    fitted, settled = _per_cohort(_moments(_core(start, core_share), scale), "cohorts"), []
    while True:
        measured = vectors.join(fitted, "cohort").withColumn("d", _distance()).select("cohort", "d", *STATS)
        again = _moments(_core(measured, core_share), scale).join(fitted.select("cohort", F.col("log_det").alias("before")), "cohort")
        again = _per_cohort(again, "cohorts")
        falls = F.col("before") - F.col("log_det") > SETTLED
        settled.append(again.where(~falls).drop("before"))
        fitted = again.where(falls).drop("before")
        if fitted.isEmpty():
            return _per_cohort(reduce(DataFrame.unionByName, settled), "cohorts")


def judge_quality(documents: DataFrame, core_share: float = CORE_SHARE, tail: float = TAIL) -> DataFrame:
    """The text statistics of each document with ``base_failed``, ``distance`` and ``kept``.

    ``kept`` is false if a base rule fails (under 50 words, or over half of
    the words in repeated phrases) or the document is an outlier among those of
    its language and source that pass. A null language or source is a group of
    its own. A group too small to have a spread keeps what passes the base rules.
    """
    ratio = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    counts = text_statistics(documents).withColumns({
        "cohort": F.to_json(F.struct("lang", "source")),
        "length": F.log1p(ratio("word_chars", "n_words")),
        "symbols": F.sqrt(ratio("n_symbols", "word_chars")),
        "lines": F.sqrt(ratio("n_dup_lines", "n_lines")),
        "phrases": F.sqrt(ratio("n_repeat_words", "n_words")),
    })
    counts = stored(counts, "text-statistics")
    fitted = fit_cohorts(counts.where("not base_failed").select("cohort", *STATS), core_share)
    bound = _chi_square_bound(tail, len(STATS))
    judged = counts.join(fitted, "cohort", "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= bound)).alias("kept"), "distance",
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all their columns."""
    return documents.join(judge_quality(documents).where("kept").select("doc_id"), "doc_id", "left_semi")
