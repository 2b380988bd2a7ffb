"""Real micro-batch runs: watermark, update mode, restart, ingest, fan-out, merge, dedup."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from hashtide.functions.codec import encode_frame
from hashtide.operators import lateness
from hashtide.sources.tables import read_count_messages, read_envelopes, read_statuses
from hashtide.streaming.counting import start_count_job
from hashtide.streaming.dedup import start_dedup_job
from tests.streams import land

DAY = datetime(2019, 2, 26, tzinfo=timezone.utc)


def _ms(hhmm: str) -> int:
    h, m = map(int, hhmm.split(":"))
    return int(DAY.timestamp() * 1000) + (h * 60 + m) * 60_000


# Watermark walk-through: per batch, (event time, tags) in, (hour, tag, total) out.
WATERMARK_CASE = [
    ([("13:10", ["a"]), ("14:10", ["a"])], {(13, "a", 1), (14, "a", 1)}),
    ([("15:30", ["b"]), ("23:00", [])], {(15, "b", 1)}),
    ([("13:20", ["a"])], set()),
    ([("13:30", ["a"]), ("16:15", ["b"])], {(16, "b", 1)}),
    ([("16:20", ["b"])], {(16, "b", 2)}),
    ([("14:05", ["a"])], {(14, "a", 2)}),
]


def _envelope_batch(spark, rows, batch):
    data = [(_ms(t), batch * 10 + i, "text", tags, batch * 100 + i) for i, (t, tags) in enumerate(rows)]
    df = spark.createDataFrame(data, "dt long, id long, text string, hashtags array<string>, offset long")
    return df.select(
        F.lit(b"someone").alias("key"),
        encode_frame("dt", "id", "text", "hashtags", 1).alias("value"),
        F.lit("tagged-posts").alias("topic"),
        F.lit(0).alias("partition"),
        "offset",
        F.timestamp_seconds(F.lit(1_551_160_000 + batch * 3600)).alias("timestamp"),
        F.lit(1).alias("timestamp_type"),
    )


def _emitted(spark, out):
    rows = spark.read.schema("hashtag string, window_start timestamp, count bigint, batch bigint").parquet(out).collect()
    by_batch: dict[int, set] = {}
    for r in rows:
        by_batch.setdefault(r.batch, set()).add((r.window_start.astimezone(timezone.utc).hour, r.hashtag, r["count"]))
    return by_batch


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_update_mode_follows_watermark(spark, workdir):
    batches = [_envelope_batch(spark, rows, b) for b, (rows, _) in enumerate(WATERMARK_CASE)]
    land(batches, f"{workdir}/in")
    stream = read_envelopes(spark, f"{workdir}/in", stream=True, options={"maxFilesPerTrigger": "1"})
    _run(start_count_job(stream, f"{workdir}/out", f"{workdir}/ck", state_partitions=2))
    got = _emitted(spark, f"{workdir}/out")
    for b, (_, want) in enumerate(WATERMARK_CASE):
        assert got.get(b, set()) == want, b


def test_restart_resumes_from_checkpoint(spark, workdir):
    batches = [_envelope_batch(spark, rows, b) for b, (rows, _) in enumerate(WATERMARK_CASE)]
    land(batches[:3], f"{workdir}/in")
    stream = read_envelopes(spark, f"{workdir}/in", stream=True, options={"maxFilesPerTrigger": "1"})
    _run(start_count_job(stream, f"{workdir}/out", f"{workdir}/ck", state_partitions=2))
    land(batches[3:], f"{workdir}/in", start=3)
    stream = read_envelopes(spark, f"{workdir}/in", stream=True, options={"maxFilesPerTrigger": "1"})
    _run(start_count_job(stream, f"{workdir}/out", f"{workdir}/ck", state_partitions=2))
    got = _emitted(spark, f"{workdir}/out")
    for b, (_, want) in enumerate(WATERMARK_CASE):
        assert got.get(b, set()) == want, b


def test_append_mode_emits_closed_windows_once(spark, workdir):
    from hashtide.streaming.counting import start_append_count

    batches = [_envelope_batch(spark, rows, b) for b, (rows, _) in enumerate(WATERMARK_CASE)]
    land(batches, f"{workdir}/in")
    stream = read_envelopes(spark, f"{workdir}/in", stream=True, options={"maxFilesPerTrigger": "1"})
    _run(start_append_count(stream, f"{workdir}/out", f"{workdir}/ck", state_partitions=2))
    rows = spark.read.schema("window_start timestamp, hashtag string, count bigint").parquet(f"{workdir}/out").collect()
    got = sorted((r.window_start.astimezone(timezone.utc).hour, r.hashtag, r["count"]) for r in rows)
    # The untagged 23:00 row never moves the watermark: the last one is 16:20 - 90 min = 14:50,
    # so only the 13:00 window is final.
    assert got == [(13, "a", 1)]
    env = batches[0]
    for b in batches[1:]:
        env = env.unionByName(b)
    want = sorted((r.window_start.astimezone(timezone.utc).hour, r.hashtag, r["count"]) for r in lateness.expected_final_counts(env, closed_only=True).collect())
    assert got == want


def test_lateness_analysis_matches_walkthrough(spark):
    env = None
    for b, (rows, _) in enumerate(WATERMARK_CASE):
        part = _envelope_batch(spark, rows, b)
        env = part if env is None else env.unionByName(part)
    changelog = lateness.expected_changelog(env).collect()
    got: dict[int, set] = {}
    for r in changelog:
        got.setdefault(r.batch, set()).add((r.window_start.astimezone(timezone.utc).hour, r.hashtag, r["count"]))
    for b, (_, want) in enumerate(WATERMARK_CASE):
        assert got.get(b, set()) == want, b
    trace = {r.batch: r for r in lateness.watermark_trace(env).collect()}
    assert trace[0].watermark is None
    assert trace[2].watermark.astimezone(timezone.utc).strftime("%H:%M") == "14:00"
    dropped = lateness.watermark_late_data(env).collect()
    assert sorted((r.batch, r.hashtag) for r in dropped) == [(2, "a"), (3, "a")]


def _status_batches(spark, folder):
    statuses = read_statuses(spark, folder).where(F.col("received_at").isNotNull())
    hours = sorted(r.h for r in statuses.select(F.date_trunc("hour", "received_at").alias("h")).distinct().collect())[:12]
    return [spark.read.parquet(folder).where(F.date_trunc("hour", "received_at") == F.lit(h)) for h in hours]


def test_dedup_stream_keeps_first_delivery(spark, workdir):
    rows = [
        (1, "2026-03-02 10:00:00", "first"),
        (1, "2026-03-02 10:00:00", "first"),
        (1, "2026-03-02 12:30:00", "again"),
        (2, "2026-03-02 11:00:00", "other"),
        (1, "2026-03-03 02:00:00", "much later"),
    ]
    df = spark.createDataFrame(rows, "id long, r string, text string").select(
        "id", F.to_timestamp("r").alias("created_at"), "text", F.lit(None).cast("struct<name:string>").alias("user"),
        F.lit(None).cast("array<struct<text:string>>").alias("hashtag_entities"), F.to_timestamp("r").alias("received_at"),
    )
    batches = [df.where(F.hour("received_at") == h).where(F.to_date("received_at") == d) for d, h in
               [("2026-03-02", 10), ("2026-03-02", 11), ("2026-03-02", 12), ("2026-03-03", 2)]]
    land(batches, f"{workdir}/in")
    stream = read_statuses(spark, f"{workdir}/in", stream=True, options={"maxFilesPerTrigger": "1"})
    _run(start_dedup_job(stream, f"{workdir}/out", f"{workdir}/ck"))
    got = sorted((r.id, r.text) for r in spark.read.parquet(f"{workdir}/out").collect())
    assert got == [(1, "first"), (1, "much later"), (2, "other")]


def test_dedup_of_many_ids_keeps_little_state(spark, workdir):
    from hashtide.streaming.dedup import BUCKETS

    base = int(DAY.timestamp())
    # 400 ids and the missing one, each delivered four times at uneven steps over some 15 hours.
    rows = [(i or None, base + i % 3600 + k * (2400 + 37 * i)) for i in range(401) for k in range(4)]
    df = spark.createDataFrame(rows, "id long, s long").select(
        "id", F.timestamp_seconds("s").alias("created_at"), F.col("s").cast("string").alias("text"),
        F.lit(None).cast("struct<name:string>").alias("user"),
        F.lit(None).cast("array<struct<text:string>>").alias("hashtag_entities"), F.timestamp_seconds("s").alias("received_at"),
    )
    # Periods of six hours, so that one batch can hold several kept deliveries of an id.
    period = F.floor((F.unix_seconds("received_at") - base) / 21_600)
    land([df.where(period == p) for p in range(max(s - base for _, s in rows) // 21_600 + 1)], f"{workdir}/in")
    stream = read_statuses(spark, f"{workdir}/in", stream=True, options={"maxFilesPerTrigger": "1"})
    query = start_dedup_job(stream, f"{workdir}/out", f"{workdir}/ck", state_partitions=2)
    _run(query)
    want, last = set(), {}
    for i, s in sorted(rows, key=lambda r: r[1]):
        if s - last.get(i, 0) > 5 * 3600:
            want.add((i, str(s)))
            last[i] = s
    got = [(r.id, r.text) for r in spark.read.parquet(f"{workdir}/out").collect()]
    assert len(want) > 401 and len(got) == len(want) and set(got) == want
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= BUCKETS + 1


def test_events_before_1970_count_in_the_first_batch(spark, workdir):
    old = spark.createDataFrame([(-7_200_000, 1, "text", ["a"], 0), (-62_135_596_800_000, 2, "text", ["b"], 1)],
                                "dt long, id long, text string, hashtags array<string>, offset long")
    land([old.select(encode_frame("dt", "id", "text", "hashtags", 1).alias("value"), "offset")], f"{workdir}/in")
    stream = read_envelopes(spark, f"{workdir}/in", stream=True)
    _run(start_count_job(stream, f"{workdir}/out", f"{workdir}/ck", state_partitions=2))
    rows = spark.read.schema("hashtag string, window_start timestamp, value string").parquet(f"{workdir}/out")
    got = {(r.hashtag, r.s) for r in rows.select("hashtag", F.unix_seconds("window_start").alias("s")).collect()}
    assert got == {("a", -7200), ("b", -62_135_596_800)}
    assert any('"start":"1969-12-31T22:00:00.000Z"' in r.value for r in rows.select("value").collect())


def test_a_replayed_batch_is_published_once(spark, workdir):
    from hashtide.streaming.sinks import envelope_folder_sink

    sink = envelope_folder_sink(f"{workdir}/topic", 2)
    batch = spark.createDataFrame([(b"a", b"1"), (b"b", b"2")], "key binary, value binary")
    sink(batch, 0)
    before = sorted(spark.read.parquet(f"{workdir}/topic").inputFiles())
    sink(batch, 0)
    assert sorted(spark.read.parquet(f"{workdir}/topic").inputFiles()) == before
    assert os.listdir(f"{workdir}/topic/_staged") == []


def test_topic_locations():
    import pytest

    from hashtide.sources.tables import broker_topic

    assert broker_topic("kafka://a:9092,b:9092/posts") == {"kafka.bootstrap.servers": "a:9092,b:9092", "topic": "posts"}
    assert broker_topic("/data/posts") is None
    with pytest.raises(ValueError):
        broker_topic("kafka://a:9092")
