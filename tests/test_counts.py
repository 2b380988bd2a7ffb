"""Counting operators against brute-force Python over built records."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from hashtide.operators import counts, sketches
from tests.builders import envelopes

H = 3_600_000
BASE = 1_772_409_600_000  # 2026-03-02T00:00:00Z


def _records(seed=7, n=400):
    rnd = random.Random(seed)
    tags = ["streamday", "Streamday", "STREAMDAY", "café", unicodedata.normalize("NFD", "café"), "data", "x", "ai_lab"]
    out = []
    for i in range(n):
        k = rnd.choice([b"alice", b"bob", b"", None, b"Signal Digest"])
        dt = BASE + rnd.randrange(0, 30 * H)
        chosen = [rnd.choice(tags) for _ in range(rnd.randrange(0, 5))]
        out.append((k, dt, rnd.randrange(50), "t", chosen, rnd.randrange(4), i, 1_772_409_600 + i * 60))
    # Odd rows: event time before 1970, a repeated tag, an exact copy.
    out.append((b"old", -H - 1, 999, "t", ["x", "x"], 0, n, 1_772_409_600))
    out.append(out[0])
    return out


def _ts(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc)


def _key(ts):
    return round(ts.replace(tzinfo=ts.tzinfo or timezone.utc).timestamp() * 1000)


def test_hourly_counts_brute_force(spark):
    recs = _records()
    want = Counter()
    for _, dt, _, _, tags, *_ in recs:
        for t in tags:
            want[(dt - dt % H, t)] += 1
    got = {(_key(r.window_start), r.hashtag): r["count"] for r in counts.hourly_hashtag_counts(envelopes(spark, recs)).collect()}
    assert got == dict(want)
    assert (-2 * H, "x") in got  # rounded down before 1970


def test_sliding_windows_brute_force(spark):
    recs = _records(n=120)
    q = 900_000
    want = Counter()
    for _, dt, _, _, tags, *_ in recs:
        last = dt - dt % q
        for k in range(4):
            for t in tags:
                want[(last - k * q, t)] += 1
    got = {(_key(r.window_start), r.hashtag): r["count"] for r in counts.sliding_window_counts(envelopes(spark, recs)).collect()}
    assert got == dict(want)


def test_normalized_counts_fold_case_and_form(spark):
    recs = _records()
    want = Counter()
    for _, dt, _, _, tags, *_ in recs:
        for t in tags:
            want[(dt - dt % H, unicodedata.normalize("NFC", t).lower())] += 1
    got = {(_key(r.window_start), r.tag): r["count"] for r in counts.normalized_hourly_counts(envelopes(spark, recs)).collect()}
    assert got == dict(want)
    variants = {(r.tag, r.variant) for r in counts.hashtag_case_variants(envelopes(spark, recs)).collect()}
    assert ("streamday", "STREAMDAY") in variants and ("data", "data") not in variants


def test_distinct_posts_and_authors(spark):
    recs = _records()
    posts, authors = {}, {}
    for key, dt, id_, _, tags, *_ in recs:
        for t in tags:
            g = (dt - dt % H, t)
            posts.setdefault(g, set()).add(id_)
            s = authors.setdefault(g, set())
            if key is not None:
                s.add(key)
    env = envelopes(spark, recs)
    got = {(_key(r.window_start), r.hashtag): r.posts for r in counts.distinct_post_hourly_counts(env).collect()}
    assert got == {g: len(s) for g, s in posts.items()}
    got = {(_key(r.window_start), r.hashtag): r.authors for r in counts.hourly_distinct_authors(env).collect()}
    assert got == {g: len(s) for g, s in authors.items()}


def test_top_k_keeps_ties(spark):
    rows = [(b"a", BASE, i, "t", [f"t{i % 12}"] * (3 if i % 12 < 2 else 1), 0, i, 0) for i in range(12)]
    top = counts.top_hashtags_per_hour(counts.hourly_hashtag_counts(envelopes(spark, rows)), k=3).collect()
    assert {r.hashtag for r in top if r.rank == 1} == {"t0", "t1"}
    # Ten tags tie for third place, and all of them are kept.
    assert len(top) == 12 and {r.rank for r in top} == {1, 3}


def test_hour_over_hour(spark):
    rows = [(b"a", BASE, 1, "t", ["x", "x"], 0, 1, 0), (b"a", BASE + H, 2, "t", ["x"], 0, 2, 0), (b"a", BASE + 3 * H, 3, "t", ["x"], 0, 3, 0)]
    got = {(_key(r.window_start) - BASE) // H: (r["count"], r.previous, r.growth) for r in counts.hashtag_hour_over_hour(
        counts.hourly_hashtag_counts(envelopes(spark, rows))).collect()}
    assert got == {0: (2, 0, None), 1: (1, 2, 0.5), 3: (1, 0, None)}


def test_sketches_within_bounds(spark, small):
    from hashtide.sources.tables import read_envelopes

    env = read_envelopes(spark, f"{small}/envelopes.parquet")
    est = {(r.window_start, r.tags_est) for r in sketches.approx_distinct_hashtags_per_hour(env).collect()}
    occ = counts.occurrences(env).selectExpr("timestamp_millis(dt - pmod(dt, 3600000)) AS w", "hashtag")
    exact = {r.w: r.n for r in occ.groupBy("w").agg(F.countDistinct("hashtag").alias("n")).collect()}
    errors = [abs(e - exact[w]) / exact[w] for w, e in est]
    assert max(errors) <= 0.25 and sorted(errors)[int(0.95 * len(errors)) - 1] <= 0.05
    heavy = {r.hashtag: r.est_count for r in sketches.approx_top_hashtags(env).collect()}
    truth = Counter(r.hashtag for r in counts.occurrences(env).select("hashtag").collect())
    n = sum(truth.values())
    assert all(t in heavy for t, c in truth.items() if c >= 0.002 * n)
    assert all(truth[t] >= 0.001 * n and abs(truth[t] - c) <= 0.0005 * n for t, c in heavy.items())
