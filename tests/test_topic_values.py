"""Topic transforms and reports on a handful of messages, with the expected values written out."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from hashtide.functions.columns import count_json
from hashtide.operators import counts, lateness, messages, statuses, topics
from hashtide.streaming.sinks import read_keyed_topic, write_keyed_topic
from tests.builders import envelopes

HOUR = 3_600_000
# 2026-03-02 00:00 UTC.
DAY1 = 1_772_409_600_000


@pytest.fixture(scope="module")
def topic(spark):
    """Five posts and two broken messages, made up for these tests, that arrive over three hours."""
    arrival = DAY1 // 1000
    good = envelopes(
        spark,
        [
            (b"ann", DAY1 + 5, 1, "one", ["a", "b", "a"], 0, 10, arrival + 60),
            (b"ann", DAY1 + 4 * HOUR, 2, "two", ["a"], 0, 11, arrival + 120),
            (b"bob", DAY1 + HOUR, 3, "late", ["b"], 1, 5, arrival + 3700),
            (None, DAY1 + 25 * HOUR, 4, "next day", ["a"], 1, 6, arrival + 3800),
            (b"", DAY1, 5, "untagged", [], 1, 7, arrival + 7300),
        ],
    )
    broken = spark.createDataFrame(
        [(b"ann", None, 0, 12, arrival + 60), (b"bob", bytes.fromhex("0000000009ff"), 1, 8, arrival + 60)],
        "key binary, value binary, partition int, offset long, ts long",
    )
    broken = broken.select(
        "key", "value", F.lit("tagged-posts").alias("topic"), "partition", "offset",
        F.timestamp_seconds("ts").alias("timestamp"), F.lit(1).alias("timestamp_type"),
    )
    return good.unionByName(broken).cache()


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def _set(*rows):
    return sorted(rows, key=repr)


def _text_times(df):
    """Timestamps as UTC text, since collected ones come in the process's own zone."""
    return df.select(*[F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS").alias(c) if t == "timestamp" else c for c, t in df.dtypes])


def test_projection_keeps_key_and_value(topic):
    assert messages.envelope_projection(topic).columns[-2:] == ["key", "value"]
    assert messages.envelope_projection(topic).count() == 7


def test_each_tag_has_its_place_time_and_window(topic):
    exploded = counts.explode_hashtags(topic)
    assert _rows(_text_times(exploded).where("offset = 10")) == _set(
        (0, 10, 0, "2026-03-02 00:00:00.005", "a"), (0, 10, 1, "2026-03-02 00:00:00.005", "b"), (0, 10, 2, "2026-03-02 00:00:00.005", "a")
    )
    assert exploded.count() == 6
    windows = _rows(_text_times(counts.tumbling_window(exploded)).where("offset = 11"))
    assert windows == [(0, 11, 0, "2026-03-02 04:00:00.000", "2026-03-02 05:00:00.000")]


def test_count_message_text(spark):
    row = spark.sql("select 'é\"' as tag, timestamp'2026-03-02 04:00:00' as s, timestamp'2026-03-02 05:00:00' as e, 3L as n")
    value = row.select(count_json("tag", "s", "e", "n")).first()[0]
    assert value == '{"hashtag":"é\\"","window":{"start":"2026-03-02T04:00:00.000Z","end":"2026-03-02T05:00:00.000Z"},"count":3}'


def test_daily_counts_and_counts_per_author(topic):
    assert _rows(_text_times(counts.daily_hashtag_counts(topic)), "window_start", "hashtag", "count") == _set(
        ("2026-03-02 00:00:00.000", "a", 3), ("2026-03-02 00:00:00.000", "b", 2), ("2026-03-03 00:00:00.000", "a", 1)
    )
    assert _rows(counts.hashtag_counts_per_author(topic)) == _set(("ann", "a", 3), ("ann", "b", 1), ("bob", "b", 1), (None, "a", 1))


def test_late_posts_are_counted_per_arrival_hour(topic):
    # After the first hour the watermark is 04:00 less 90 minutes, so bob's post of 01:00 is too late.
    assert _rows(lateness.late_arrival_report(topic), "batch", "kept", "dropped") == [(0, 4, 0), (1, 1, 1), (2, 0, 0)]
    trace = _rows(_text_times(lateness.watermark_trace(topic)), "batch", "watermark", "max_event_time")
    assert trace == [
        (0, None, "2026-03-02 04:00:00.000"),
        (1, "2026-03-02 02:30:00.000", "2026-03-03 01:00:00.000"),
        (2, "2026-03-02 23:30:00.000", None),
    ]
    assert _rows(lateness.watermark_late_data(topic), "batch", "partition", "offset", "hashtag") == [(1, 1, 5, "b")]


def test_load_per_author_and_partition(topic):
    assert _rows(topics.author_record_counts(topic)) == _set(("ann", 3, 3 / 7), ("bob", 2, 2 / 7), (None, 1, 1 / 7), ("", 1, 1 / 7))
    columns = ["partition", "messages", "distinct_keys", "top_key", "top_key_messages", "min_offset", "max_offset"]
    assert _rows(topics.partition_balance_report(topic), *columns) == [(0, 3, 1, "ann", 3, 10, 12), (1, 4, 2, "bob", 2, 5, 8)]


def test_broken_messages_are_set_aside_and_reported(topic):
    good, bad = messages.split_quarantine(messages.with_decoded(topic))
    assert _rows(good, "offset", "author", "text") == _set((10, "ann", "one"), (11, "ann", "two"), (5, "bob", "late"), (6, None, "next day"), (7, "", "untagged"))
    assert _rows(bad, "partition", "offset", "error") == [(0, 12, "null_value"), (1, 8, "bad_body")]
    assert _rows(messages.corrupt_frame_report(topic), "partition", "error", "messages", "share") == [(0, "null_value", 1, 1 / 3), (1, "bad_body", 1, 1 / 4)]
    assert _rows(messages.schema_id_report(topic), "schema_id", "messages", "decoded") == [(1, 5, 5), (9, 1, 0)]


def test_round_trip_tells_unusual_frames(spark, topic):
    assert _rows(messages.frame_round_trip(topic), "same_record", "same_bytes") == [(True, True)] * 5
    longer = topic.where("offset = 10").withColumn("value", F.concat("value", F.lit(b"\x00")))
    assert _rows(messages.frame_round_trip(longer), "same_record", "same_bytes") == [(True, False)]


def test_keyed_topic_keeps_rows_and_gathers_keys(topic, spark, workdir):
    write_keyed_topic(topic, f"{workdir}/topic")
    back = read_keyed_topic(spark, f"{workdir}/topic")
    assert _rows(back, "key", "value") == _rows(topic, "key", "value")
    assert back.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").count() == 0


def test_delay_quantiles(spark):
    created = F.lit("2026-03-02 12:00:00").cast("timestamp")
    posts = spark.range(1, 101).select(created.alias("created_at"), (created + F.make_dt_interval(secs="id")).alias("received_at"))
    assert _rows(statuses.arrival_delay_quantiles(posts)) == [(date(2026, 3, 2), 50, 90, 99)]
