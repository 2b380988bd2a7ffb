"""Whole batches, sinks that catch up, clocks that run ahead, stored state, compaction, late copies in the archive."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hashtide.operators import lateness
from hashtide.sources.tables import read_count_messages, read_envelopes
from hashtide.streaming.archive import read_archive, start_archive_job
from hashtide.streaming.counting import checkpoint_state_report, start_count_job, stored_totals
from hashtide.streaming.sinks import FanOut, catch_up, deliveries, envelope_folder_sink
from tests.builders import envelopes
from tests.streams import land

HOUR = 3600
ONE_FILE = {"maxFilesPerTrigger": "1"}


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def totals(spark, out):
    rows = spark.read.schema("hashtag string, window_start timestamp, window_end timestamp, count bigint, batch bigint").parquet(out)
    return rows.groupBy("window_start", "window_end", "hashtag").agg(F.max_by("count", "batch").alias("count"))


def as_set(frame):
    return {tuple(r) for r in frame.collect()}


def test_a_sink_gets_exactly_what_it_missed(spark, workdir):
    got, down = [], {1, 2}

    def flaky(batch, number):
        if number in down:
            raise RuntimeError("unavailable")
        got.append((number, sorted(bytes(r.value) for r in batch.collect())))

    topic = envelope_folder_sink(f"{workdir}/topic")
    values = [[b"0", b"00"], [b"1"], [], [b"3", b"3"]]

    def frame(number):
        rows = [(i, None, None, b"k", v) for i, v in enumerate(values[number])]
        return spark.createDataFrame(rows, "id bigint, received_at timestamp, timestamp timestamp, key binary, value binary")

    for run in ((0, 1), (1, 2, 3)):  # the first run ends before batch 1 is committed, so it is replayed
        fan = FanOut([("flaky", flaky)], failure_log=f"{workdir}/log")
        for number in run:
            topic(frame(number), number)
            fan(frame(number), number)
    with pytest.raises(RuntimeError):
        down.remove(1)
        catch_up(spark, "flaky", flaky, f"{workdir}/topic", f"{workdir}/log")  # stops at batch 2
    down.clear()
    assert catch_up(spark, "flaky", flaky, f"{workdir}/topic", f"{workdir}/log") == [2]
    assert catch_up(spark, "flaky", flaky, f"{workdir}/topic", f"{workdir}/log") == []
    assert sorted(got) == [(i, sorted(v)) for i, v in enumerate(values)]
    assert {r.batch_id for r in deliveries(spark, f"{workdir}/log").where("error is not null").collect()} == {1, 2}


def test_a_failure_that_a_replay_mends_is_forgotten(spark, workdir):
    frame = spark.createDataFrame([(b"v",)], "value binary")
    fails = [True]

    def sink(batch, number):
        if fails.pop():
            raise RuntimeError("unavailable")

    FanOut([("s", sink)], failure_log=f"{workdir}/log")(frame, 0)
    fails = [False]
    FanOut([("s", sink)], failure_log=f"{workdir}/log")(frame, 0)
    assert deliveries(spark, f"{workdir}/log").count() == 0


def plain_count(batches, clock_safe):
    """Totals by the rules of the count, in a loop. Times in seconds."""
    counts, newest, watermark = Counter(), None, None
    for rows in batches:
        for _, dt, _, _, tags, _, _, arrived in rows:
            start = dt // 1000 // HOUR * HOUR
            for tag in tags:
                if watermark is None or start + HOUR > watermark:
                    counts[start, tag] += 1
                seen = min(dt / 1000, arrived) if clock_safe else dt / 1000
                newest = seen if newest is None else max(newest, seen)
        watermark = None if newest is None else newest - 90 * 60
    return dict(counts)


@pytest.mark.parametrize("clock_safe", [False, True])
def test_future_posts_close_no_window_if_asked(spark, workdir, clock_safe):
    far = 253_370_764_800_000  # the year 9999
    times = [[100, 101, far // 1000 // HOUR], [100, 102, 99], [103, 101, 98], [104, 100, 101, 102], [101, 110], [104, 109]]
    batches = [
        [(b"k", min(h * HOUR * 1000 + 1800_000, far), i, "x", ["a", "b"][: 1 + i % 2], 0, 100 * n + i, (102 + n) * HOUR) for i, h in enumerate(hours)]
        for n, hours in enumerate(times)
    ]
    land([envelopes(spark, rows) for rows in batches], f"{workdir}/in")
    stream = read_envelopes(spark, f"{workdir}/in", stream=True, options=ONE_FILE)
    finish(start_count_job(stream, f"{workdir}/out", f"{workdir}/ck", clock_safe=clock_safe, state_partitions=2))
    got = {(int(r.window_start.timestamp()), r.hashtag): r["count"] for r in totals(spark, f"{workdir}/out").collect()}
    want = plain_count(batches, clock_safe)
    assert got == want and (len(want) > 8) == clock_safe


def test_stored_totals_equal_published_ones_after_a_restart(spark, workdir, tiny):
    topic = read_envelopes(spark, f"{tiny}/envelopes.parquet").where("timestamp < '2026-03-03 06:00'")
    hours = sorted(r.h for r in topic.select(F.date_trunc("hour", "timestamp").alias("h")).distinct().collect())
    batches = [topic.where(F.date_trunc("hour", "timestamp") == F.lit(h)) for h in hours]
    for part, start in ((batches[:7], 0), (batches[7:], 7)):
        land(part, f"{workdir}/in", start=start)
        stream = read_envelopes(spark, f"{workdir}/in", stream=True, options=ONE_FILE)
        finish(start_count_job(stream, f"{workdir}/out", f"{workdir}/ck", state_partitions=2))
    report = checkpoint_state_report(stored_totals(spark, f"{workdir}/ck"), totals(spark, f"{workdir}/out"), topic).collect()
    assert report and all(r.stored == r.published for r in report)
    newest = max(r.window_end for r in report)
    final = lateness.expected_final_counts(topic).where(F.col("window_end") >= F.lit(newest) - F.expr("interval 1 hour"))
    assert as_set(final.select("window_start", "window_end", "hashtag", "count")) <= {(r.window_start, r.window_end, r.hashtag, r.stored) for r in report}


def test_copies_days_later_are_not_archived_again(spark, workdir):
    message = lambda offset, day: (b"k", 1000, offset, "x", ["a"], 0, offset, day * 24 * HOUR)
    broken = envelopes(spark, [message(3, 0)]).withColumn("value", F.lit(b"\x01"))
    first = envelopes(spark, [message(1, 0), message(2, 0), message(2, 0)]).unionByName(broken)
    later = [envelopes(spark, [message(10, 1)]), envelopes(spark, [message(2, 0), message(11, 2), message(5, 1)]).unionByName(broken)]
    for i, batch in enumerate([first, *later]):
        land([batch], f"{workdir}/in", start=i)
        finish(start_archive_job(read_envelopes(spark, f"{workdir}/in", stream=True), f"{workdir}/posts", f"{workdir}/bad", f"{workdir}/ck"))
    assert sorted(r.offset for r in read_archive(spark, f"{workdir}/posts").collect()) == [1, 2, 5, 10, 11]
    assert [r.offset for r in spark.read.parquet(f"{workdir}/bad").collect()] == [3]
