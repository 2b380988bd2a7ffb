"""Keyword matching, author default, required fields and feed reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from hashtide.operators import statuses as S
from hashtide.schemas import STATUS_SCHEMA


def _statuses(spark, rows):
    return spark.createDataFrame(rows, STATUS_SCHEMA)


@pytest.mark.parametrize(
    "text,hit",
    [
        ("#AI today", True), ("AI's future", True), ("ai-powered", True), ("Data: now", True), ("BIG", True),
        ("said nothing", False), ("bigger", False), ("bigdata", False), ("big_data", False), ("database", False),
        ("données big", True), ("learning2", False), (None, False), ("", False),
    ],
)
def test_whole_word_match(spark, text, hit):
    df = _statuses(spark, [(1, None, text, None, None, None)])
    assert S.track_filter(df).count() == int(hit)


def test_author_default(spark):
    rows = [(1, None, "t", None, None, None), (2, None, "t", (None,), None, None), (3, None, "t", ("test user",), None, None), (4, None, "t", ("",), None, None)]
    got = {r.id: r.author for r in S.record_projection(_statuses(spark, rows)).collect()}
    assert got == {1: "unknown", 2: "unknown", 3: "test user", 4: ""}


def test_required_fields_reasons_in_order(spark):
    from datetime import datetime

    now = datetime(2026, 3, 2, 10, 0)
    tags = [("a",)]
    rows = [
        (1, now, "t", None, tags, now),
        (2, None, None, None, tags, now),
        (None, now, None, None, tags, now),
        (4, now, None, None, tags, now),
        (5, now, "t", None, None, now),
        (6, now, "t", None, [("a",), (None,)], now),
        (7, now, "", None, [], now),
    ]
    got = {r.id: (r.valid, r.reason) for r in S.required_fields(S.record_projection(_statuses(spark, rows))).collect()}
    assert got == {
        1: (True, None), 2: (False, "missing_dt"), None: (False, "missing_id"), 4: (False, "missing_text"),
        5: (False, "missing_hashtags"), 6: (False, "null_hashtag"), 7: (True, None),
    }


def test_track_filter_by_list_uses_active_trimmed_terms(spark, tiny):
    from hashtide.sources.tables import read_track_terms

    terms = read_track_terms(spark, f"{tiny}/track_terms.parquet")
    assert sorted(r.keyword for r in S.tracked_keywords(terms, "infra").collect()) == ["cloud", "cluster", "data", "latency"]
    rows = [(1, None, "Cloud and DATA", None, None, None), (2, None, "storage only", None, None, None)]
    got = S.track_filter_by_list(_statuses(spark, rows), terms, "infra").collect()
    assert [(r.id, r.matched) for r in got] == [(1, ["cloud", "data"])]
    with pytest.raises(ValueError):
        S.track_filter_by_list(_statuses(spark, rows), terms, "no such list")


def test_dedup_keeps_earliest_delivery(spark):
    from datetime import datetime

    rows = [(1, None, "late", None, None, datetime(2026, 3, 2, 12)), (1, None, "early", None, None, datetime(2026, 3, 2, 9)), (2, None, "x", None, None, datetime(2026, 3, 2, 9))]
    got = {r.id: r.text for r in S.dedup_statuses(_statuses(spark, rows)).collect()}
    assert got == {1: "early", 2: "x"}


def test_funnel_stages_shrink(spark, small):
    from hashtide.plans import catalog

    rows = catalog.ingest_funnel_report(spark, small).collect()
    assert all(r.landed >= r.matched >= r.tagged >= r.published for r in rows)
    assert sum(r.published for r in rows) == catalog.ingest_job(spark, small).count()


def test_long_keyword_lists_match_like_short_ones(spark):
    # Made-up posts and keywords, with symbols, overlaps, repeats and letters of unusual case.
    texts = ["Machine learning, AI!", "machine-learning", "a\\Eb c++ \U0001f525", "the A\u0130 cour\u017fe, 3 \u212a", "said", None, "", "said AI", "said AI"]
    posts = spark.createDataFrame([(min(i, 7), t) for i, t in enumerate(texts)], "id long, text string").selectExpr(
        "id", "cast('2026-03-01' as timestamp) as received_at", "text"
    )
    keywords = [" machine learning", "learning", "AI ", "ai", "c++", "\U0001f525", "a\\Eb", "course", "\t", "++", "k"]
    terms = spark.createDataFrame([("default", t, True) for t in keywords], "list_name string, term string, active boolean")
    filler = spark.range(12_000).selectExpr("'default' as list_name", "concat('term', id) as term", "true as active")
    found = []
    for listed, limit in ((terms, 1000), (terms, 1), (terms.unionByName(filler), 1000)):
        rows = S.track_filter_by_list(posts, listed, pattern_terms=limit).collect()
        found.append(sorted((r.id, r.matched) for r in rows))
    assert found[0] == found[1] == found[2]
    assert found[0] == [
        (0, ["ai", "learning", "machine learning"]), (1, ["learning"]), (2, ["a\\eb", "c++", "\U0001f525"]),
        (3, ["ai", "course", "k"]), (7, ["ai"]), (7, ["ai"]),
    ]
