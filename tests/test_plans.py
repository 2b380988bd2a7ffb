"""Physical plan shape of the flagship count and the ingest job."""

from __future__ import annotations

from hashtide.plans import catalog
from hashtide.sources.tables import read_statuses


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_count_has_one_shuffle_and_one_decode(spark, tiny):
    plan = _plan(catalog.hourly_hashtag_counts(spark, tiny))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("ArrowEvalPython") == 1
    # Partial aggregation before the shuffle, final after it.
    assert "partial_count" in plan
    # Only the value column is read from the topic.
    assert "ReadSchema: struct<value:binary>" in plan


def test_reports_decode_the_topic_once(spark, tiny):
    once = (
        catalog.corrupt_frame_report, catalog.author_sessions, catalog.hashtag_hour_over_hour, catalog.hashtag_burst_detection,
        catalog.late_arrival_report, catalog.watermark_trace,
    )
    for query in once:
        assert _plan(query(spark, tiny)).count("ArrowEvalPython") == 1, query.__name__
