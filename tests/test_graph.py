"""Co-occurrence, components and rank against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np

from hashtide.operators import graph
from hashtide.operators.sessions import sessionize
from tests.builders import envelopes


def _records(seed=3, n=300):
    rnd = random.Random(seed)
    tags = [f"t{i}" for i in range(15)] + ["T1", "é"]
    out = []
    for i in range(n):
        chosen = [rnd.choice(tags) for _ in range(rnd.randrange(0, 6))]
        out.append((b"k", 1_772_409_600_000 + i, i, "x", chosen, 0, i, 0))
    return out


def _pairs(recs):
    c = Counter()
    for *_, tags, _, _, _ in [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7]) for r in recs]:
        pass
    for r in recs:
        s = sorted(set(r[4]), key=lambda t: t.encode())
        for a, b in itertools.combinations(s, 2):
            c[(a, b)] += 1
    return c


def test_cooccurrence_brute_force(spark):
    recs = _records()
    got = {(r.tag_a, r.tag_b): r.records for r in graph.hashtag_cooccurrence(envelopes(spark, recs)).collect()}
    assert got == dict(_pairs(recs))


def test_components_brute_force(spark):
    recs = _records(n=120)
    pairs = {p: c for p, c in _pairs(recs).items() if c >= 5}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for t in parent:
        members.setdefault(find(t), []).append(t)
    want = {t: (min(m, key=lambda s: s.encode()), len(m)) for m in members.values() for t in m}
    co = graph.hashtag_cooccurrence(envelopes(spark, recs))
    got = {r.hashtag: (r.component, r.size) for r in graph.hashtag_components(co, 5).collect()}
    assert got == want


def test_rank_matches_power_iteration(spark):
    recs = _records(n=80)
    pairs = _pairs(recs)
    nodes = sorted({t for p in pairs for t in p})
    idx = {t: i for i, t in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in pairs.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        r = 0.15 / len(nodes) + 0.85 * (r @ p)
    got = {row.hashtag: row.rank for row in graph.hashtag_rank(graph.hashtag_cooccurrence(envelopes(spark, recs))).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[t] - r[idx[t]]) for t in nodes) < 1e-9


def test_sessions_brute_force_across_slices(spark):
    rnd = random.Random(5)
    events = [(rnd.choice(["a", "b", ""]), rnd.randrange(0, 12 * 3_600_000)) for _ in range(300)]
    events += [("a", 5), ("a", 5)]  # an exact copy
    want = set()
    for author in {a for a, _ in events}:
        times = sorted(t for a, t in events if a == author)
        start, prev, n = times[0], times[0], 1
        for t in times[1:]:
            if t - prev >= 1_800_000:
                want.add((author, start, prev + 1_800_000, n))
                start, n = t, 0
            prev = t
            n += 1
        want.add((author, start, prev + 1_800_000, n))
    df = spark.createDataFrame(events, "author string, t_ms long")
    # Small slices force sessions to span several of them.
    got = {(r.author, r.start_ms, r.end_ms, r.records) for r in sessionize(df, slice_ms=600_000).collect()}
    assert got == want
