"""Judge URLs by host and path rules, and the rest by a character language-model ratio.

URLs that a rule allows or blocks are examples. Two Markov models of their
characters are estimated, one per verdict. Each predicts a character from up to
``ORDER`` characters before it, backing off smoothly to shorter contexts it has
seen more of. A URL without a rule is judged by the difference of the two mean
log-likelihoods per character, against a threshold calibrated on the examples.

All of it is DataFrame and SQL functions. Characters are merged to distinct
character sequences with counts before anything is shuffled, so sequences that
every URL shares cost one row per task. For scoring, the sequences go into a
table with a fixed number of slots, so that each task can hold it and no
character of a URL is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtide.checkpoints import stored

# Characters of context.
ORDER = 4
# Weight of the shorter context's prediction, in observations.
BACKOFF = 2.0
# What a character of unknown kind costs: one of so many.
ALPHABET = 256
# Slots of the scoring table, which takes some 80 MB when full. Sequences that share one get their mean score, by how often each occurs.
SLOTS = 1 << 21


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """``(host, path)``; both empty if the URL is null or has no ``://``. Only A-Z is lower-cased, in the host."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    found = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule string, verdict string>")


def _sequences(host: Column, path: Column) -> Column:
    """Each character with the ``ORDER`` before it. Digits are alike; the text is marked at both ends."""
    text = F.concat(F.lit("\x02" * ORDER), F.regexp_replace(F.concat(host, path), "[0-9]", "0"), F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(text) - ORDER), lambda i: F.substring(text, i, F.lit(ORDER + 1)))


def _slot(chars: str) -> Column:
    return F.pmod(F.xxhash64(chars), F.lit(SLOTS)).cast("int")


def _score_sequences(counts: DataFrame) -> DataFrame:
    """``(chars, n, ratio)``: log-likelihood of the last character given the others, allowed minus blocked."""
    table = counts.select("chars", "n").withColumns({"p_allow": F.lit(1.0 / ALPHABET), "p_block": F.lit(1.0 / ALPHABET)})
    for order in range(ORDER + 1):  # from no context to the longest
        tail = F.substring("chars", ORDER + 1 - order, order + 1)
        seen = counts.groupBy(tail.alias("tail")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        seen = seen.withColumn("context", F.substring("tail", 1, order))
        totals = seen.groupBy("context").agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
        table = table.withColumn("tail", tail).join(seen.join(totals, "context").drop("context"), "tail").select(
            "chars",
            "n",
            *[
                ((F.col(v) + BACKOFF * F.col(f"p_{v}")) / (F.col(f"all_{v}") + BACKOFF)).alias(f"p_{v}")
                for v in ("allow", "block")
            ],
        )
    return table.select("chars", "n", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def score_urls(urls: DataFrame) -> DataFrame:
    """``(page_id, score)`` of ``urls(page_id, host, path, verdict)``, learning from rows that have a verdict."""
    rows = urls.select("page_id", "verdict", F.explode(_sequences(F.col("host"), F.col("path"))).alias("chars"))
    seen = {v: F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")}
    counts = rows.groupBy("chars").agg(F.count(F.lit(1)).alias("n"), *seen.values())
    ratios = _score_sequences(stored(counts, "url-sequences")).groupBy(_slot("chars").alias("slot"))
    table = stored(ratios.agg((F.sum(F.col("ratio") * F.col("n")) / F.sum("n")).cast("float").alias("ratio")), "url-ratios")
    scored = rows.select("page_id", _slot("chars").alias("slot")).join(F.broadcast(table), "slot")
    return scored.groupBy("page_id").agg(F.avg("ratio").alias("score"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Verdict of every page: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``, ``score``.

    ``score`` is the mean log-likelihood ratio per character. The threshold
    lies between the mean scores of allowed and blocked examples, nearer to the
    group that scatters less. If one kind of example is missing, URLs without a
    rule are allowed. A null or malformed URL has an empty host and path and is
    judged like any other. Other columns are ignored.
    """
    host, path = url_parts("url")
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("m", matching_rule(F.col("host"), F.col("path"), rules)).select("page_id", "host", "path", "m.rule", "m.verdict")
    scored = stored(ruled.join(score_urls(ruled), "page_id", "left"), "url-scores")
    spread = scored.groupBy("verdict").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd")).where("verdict is not null")
    known = {r["verdict"]: r for r in spread.collect()}  # two rows at most
    if len(known) == 2:
        allow, block = known["allow"], known["block"]
        widths = allow["sd"] + block["sd"]
        share = block["sd"] / widths if widths else 0.5
        threshold = block["mean"] + share * (allow["mean"] - block["mean"])
    else:
        threshold = float("-inf")
    judged = F.when(F.coalesce("score", F.lit(0.0)) >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")
