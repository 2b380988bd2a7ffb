"""Take authors out of landed and archived posts, and correct the totals that counted them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashtide.functions.columns import author_or_default, count_json, utf8_text
from hashtide.operators.counts import occurrences, windowed_counts
from hashtide.schemas import HOUR_MS


def _by(author: Column, authors: Iterable[str]) -> Column:
    """Whether the name is exactly one of ``authors``; a null name is nobody's."""
    return F.coalesce(author.isin(list(authors)), F.lit(False))


def statuses_without(statuses: DataFrame, authors: Iterable[str]) -> DataFrame:
    """Landed statuses of everybody else, unchanged."""
    return statuses.where(~_by(author_or_default("user"), authors))


def messages_without(envelopes: DataFrame, authors: Iterable[str]) -> DataFrame:
    """Archived messages of everybody else, unchanged; undecodable ones go by their key like any other."""
    return envelopes.where(~_by(utf8_text("key"), authors))


def erasure_corrections(envelopes: DataFrame, authors: Iterable[str]) -> DataFrame:
    """New totals of every (window, hashtag) that counted an erased message, as count messages.

    ``erased`` occurrences go and ``count`` stay, possibly none. Both come from
    one aggregate, so the topic is decoded once.
    """
    marked = envelopes.withColumn("erased", _by(utf8_text("key"), authors))
    totals = windowed_counts(occurrences(marked, "erased"), HOUR_MS, erased=F.count_if("erased")).where("erased > 0")
    rows = totals.select("window_start", "window_end", "hashtag", "erased", (F.col("count") - F.col("erased")).alias("count"))
    return rows.withColumns({"key": F.col("hashtag"), "value": count_json("hashtag", "window_start", "window_end", "count")})
