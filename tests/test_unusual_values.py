"""Legal but rare values, and failures in the middle of a stream. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from hashtide.operators import counts, forecast, sessions, sketches
from hashtide.operators.components import connected_components
from hashtide.sources import read_statuses
from tests.builders import envelopes

FAR = 9_000_000_000_000_000


def test_one_extreme_time_spoils_no_report(spark):
    rows = [(b"ann", 3_600_000 * i, i, "t", ["a"], 0, i, 3600 * i) for i in range(1, 4)]
    rows.append((b"ann", FAR, 9, "t", ["a"], 0, 9, 3600))
    topic = envelopes(spark, rows)
    assert sessions.author_sessions(topic).count() == 3
    first = counts.hashtag_first_seen(topic).first()
    assert first["first_event"] is not None and first["occurrences"] == 4


def test_far_future_posts_do_not_move_the_forecast(spark):
    rows = [(b"k", 3_600_000 * i, i, "t", ["a"], 0, i, 3600 * i) for i in range(48)]
    rows.append((b"k", 250_000_000_000_000, 99, "t", ["a"], 0, 99, 3600))
    plain, spoiled = (forecast.seasonal_forecast(forecast.plausible_hourly_counts(envelopes(spark, r))) for r in (rows[:-1], rows))
    assert sorted(plain.collect()) == sorted(spoiled.collect())


def test_empty_author_is_an_author(spark):
    topic = envelopes(spark, [(b"", 1, 1, "t", ["a", ""], 0, 1, 1), (b"x", 1, 2, "t", ["a"], 0, 2, 1)])
    estimates = {r["hashtag"]: r["authors_est"] for r in sketches.approx_distinct_authors_per_hashtag(topic).collect()}
    assert estimates == {"a": 2, "": 1}
    assert sketches.approx_distinct_hashtags_per_hour(topic).first()["tags_est"] == 2


def _count(value: str, offset: int = 1):
    return (b"a", value.encode(), "hashtag-counts", 0, offset, datetime.fromtimestamp(offset, tz=timezone.utc), 1)


MESSAGES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int"
WINDOW = '"window":{"start":"2026-03-02T14:00:00.000Z","end":"2026-03-02T15:00:00.000Z"}'


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (900, 900), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500, 900: 900}
