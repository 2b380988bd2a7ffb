"""Hot keys, bursts and message lag against plain Python."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta, timezone
from fractions import Fraction

from hashtide.operators import counts, topics
from hashtide.plans import catalog

HOUR = timedelta(hours=1)


def test_salting_report_evens_the_load(spark, tiny):
    topic = spark.read.parquet(f"{tiny}/envelopes.parquet")
    rows = [(r.partition, None if r.key is None else bytes(r.key).decode("utf-8", "replace")) for r in topic.select("partition", "key").collect()]
    pairs, authors, parts = Counter(rows), Counter(a for _, a in rows), Counter(p for p, _ in rows)
    even = Fraction(len(rows), len(parts))
    want = {}
    for (p, a), n in pairs.items():
        want[a, p] = (n, round(n / parts[p], 9), max(1, math.ceil(Fraction(authors[a]) / (even / 10))))
    got = catalog.author_hot_key_salting_report(spark, tiny).collect()
    assert {(r.author, r.partition): (r.messages, round(r.partition_share, 9), r.salt_buckets) for r in got} == want
    assert len(got) == len(want)


def test_salting_report_of_an_exact_fit(spark):
    # 20 messages in 2 partitions: an even load of 10, of which one bucket may hold 1.
    rows = [(b"a" if i < 3 else None if i < 5 else f"k{i}".encode(), i % 2) for i in range(20)]
    got = topics.author_hot_key_salting_report(spark.createDataFrame(rows, "key binary, partition int")).collect()
    assert {r.author: r.salt_buckets for r in got} == {"a": 3, None: 2} | {f"k{i}": 1 for i in range(5, 20)}


def test_bursts_match_the_definition(spark, small):
    hourly = {(r.hashtag, r.window_start): r["count"] for r in catalog.hourly_hashtag_counts(spark, small).collect()}
    want = {}
    for (tag, start), n in hourly.items():
        try:
            past = [hourly.get((tag, start - i * HOUR), 0) for i in range(1, 25)]
        except OverflowError:
            continue
        total, squares = sum(past), sum(x * x for x in past)
        if n >= 5 and 24 * n > total and (24 * n - total) ** 2 > 9 * (24 * squares - total**2):
            want[tag, start] = (n, round(total / 24, 9), round(math.sqrt(24 * squares - total**2) / 24, 9))
    got = {
        (r.hashtag, r.window_start): (r["count"], round(r.trailing_mean, 9), round(r.trailing_stddev, 9))
        for r in catalog.hashtag_burst_detection(spark, small).collect()
    }
    assert want and got == want


def test_a_tie_is_no_burst(spark):
    # Made-up counts: 12 hours of 0 and 12 of 2 give mean 1 and deviation 1, so 4 ties and 5 bursts.
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(start + i * HOUR, tag, 2) for i in range(0, 24, 2) for tag in "ab"]
    rows += [(start + 24 * HOUR, "a", 4), (start + 24 * HOUR, "b", 5)]
    hourly = spark.createDataFrame(rows, "window_start timestamp, hashtag string, count long")
    assert [r.hashtag for r in counts.hashtag_burst_detection(hourly, min_count=3).collect()] == ["b"]
