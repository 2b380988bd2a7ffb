"""Cost of lateness allowances and the history of published totals, against plain loops."""

from __future__ import annotations

from collections import defaultdict

from hashtide.operators import lateness
from hashtide.operators.counts import occurrences
from hashtide.sources.tables import read_count_messages, read_envelopes

HOUR = 3_600_000


def test_allowances_equal_a_replay(spark, tiny):
    topic = read_envelopes(spark, f"{tiny}/envelopes.parquet")
    batches = defaultdict(list)
    for r in occurrences(topic, "timestamp").collect():
        batches[int(r.timestamp.timestamp()) // 3600].append((r.dt, r.hashtag))
    total = sum(map(len, batches.values()))
    got = {r.delay_minutes: r for r in lateness.lateness_allowance_report(topic).collect()}
    assert sorted(got) == sorted(lateness.ALLOWANCES)
    for delay, row in got.items():
        newest, dropped, kept, most = None, 0, set(), 0
        for _, rows in sorted(batches.items()):
            mark = None if newest is None else newest - delay * 60_000
            for dt, tag in rows:
                start = dt // HOUR * HOUR
                if mark is None or start + HOUR > mark:
                    kept.add((start, tag))
                else:
                    dropped += 1
            newest = max([dt for dt, _ in rows] + ([] if newest is None else [newest]))
            kept = {(s, t) for s, t in kept if s + HOUR > newest - delay * 60_000}
            most = max(most, len(kept))
        assert (row.dropped, row.open_totals) == (dropped, most) and abs(row.dropped_share - dropped / total) < 1e-12
    assert got[90].dropped == lateness.watermark_late_data(topic).count()


def test_allowances_of_an_empty_topic(spark, tiny):
    rows = lateness.lateness_allowance_report(read_envelopes(spark, f"{tiny}/envelopes.parquet").limit(0), [90]).collect()
    assert [tuple(r) for r in rows] == [(90, 0, None, 0)]
