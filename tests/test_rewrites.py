"""Erasure of authors, migration of a topic, and a live count that starts with its history."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from hashtide.operators.counts import hourly_hashtag_counts
from hashtide.operators.messages import decode_records
from hashtide.plans import rewrites
from hashtide.sources.tables import read_envelopes
from tests.builders import envelopes
from tests.compare import spark_rows

HOUR = 3600
AUTHOR = "Signal Digest"


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def keyed_counts(frame, name="count"):
    return {(r["window_start"], r["hashtag"]): r[name] for r in frame.collect()}


def test_erasure(spark, folder, workdir):
    out, again = f"{workdir}/erased", f"{workdir}/again"
    statuses, topic = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("statuses", "envelopes"))
    rewrites.erase_authors(spark, f"{folder}/statuses.parquet", f"{folder}/envelopes.parquet", [AUTHOR], out)
    kept = spark.read.parquet(f"{out}/topic")
    assert spark_rows(kept) == Counter({r: n for r, n in spark_rows(topic).items() if r[topic.columns.index("key")] != AUTHOR.encode()})
    want = [r for r in statuses.select("id", "user.name").collect() if r["name"] != AUTHOR]
    assert Counter(spark.read.parquet(f"{out}/statuses").select("id", "user.name").collect()) == Counter(want)

    before, after = keyed_counts(hourly_hashtag_counts(topic)), keyed_counts(hourly_hashtag_counts(kept))
    corrections = rewrites.read_corrections(spark, out)
    changed = {k: after.get(k, 0) for k, n in before.items() if after.get(k, 0) != n}
    assert keyed_counts(corrections) == changed
    assert keyed_counts(corrections, "erased") == {k: before[k] - n for k, n in changed.items()}

    rewrites.erase_authors(spark, f"{out}/statuses", f"{out}/topic", [AUTHOR], again)
    assert rewrites.read_corrections(spark, again).count() == 0


def test_names_match_exactly(spark, workdir):
    rows = [(k, HOUR * 1000, i, "x", ["a"], 0, i, HOUR) for i, k in enumerate([b"Ann", b"ann", b"Ann ", b"Bob", None])]
    envelopes(spark, rows).write.parquet(f"{workdir}/topic")
    users = [(1, ("Ann",)), (2, ("ann",)), (3, (None,)), (4, None)]
    spark.createDataFrame(users, "id long, user struct<name: string>").write.parquet(f"{workdir}/statuses")
    rewrites.erase_authors(spark, f"{workdir}/statuses", f"{workdir}/topic", ["Ann", "Bob", "unknown"], f"{workdir}/out")
    assert {r.offset for r in spark.read.parquet(f"{workdir}/out/topic").collect()} == {1, 2, 4}
    assert {r.id for r in spark.read.parquet(f"{workdir}/out/statuses").collect()} == {2}  # posts without a name are by "unknown"
    assert [(r.erased, r["count"]) for r in rewrites.read_corrections(spark, f"{workdir}/out").collect()] == [(2, 3)]


def test_a_rewrite_is_whole_or_absent(spark, workdir):
    def broken(folder):
        spark.range(1).write.parquet(f"{folder}/part")
        raise RuntimeError("stopped")

    out = f"{workdir}/out"
    with pytest.raises(RuntimeError):
        rewrites._rewrite(spark, out, broken)
    rewrites._rewrite(spark, out, lambda folder: spark.range(2).write.parquet(f"{folder}/part"))
    rewrites._rewrite(spark, out, broken)  # finished, so nothing runs
    assert spark.read.parquet(f"{out}/part").count() == 2
    with pytest.raises(FileExistsError):
        rewrites._rewrite(spark, workdir, broken)


def test_one_key_fills_many_tasks(spark):
    """A key with all the rows is numbered by several tasks, without gaps."""
    from hashtide.operators.migration import numbered

    rows = spark.range(4000).select(
        F.lit("t").alias("old_topic"), (F.col("id") % 3).cast("int").alias("old_partition"), F.col("id").alias("old_offset"),
        F.current_timestamp().alias("timestamp"), F.lit(5).alias("partition"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = numbered(rows.unionByName(rows))
        assert placed.select("old_offset", "offset").where("old_offset <> offset").count() == 0 and placed.count() == 4000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def live_totals(spark, out):
    rows = spark.read.schema("hashtag string, window_start timestamp, count bigint, batch bigint").parquet(out)
    last = rows.groupBy("window_start", "hashtag").agg(F.max_by("count", "batch").alias("count")).collect()
    return {(int(r.window_start.timestamp()) // HOUR, r.hashtag): r["count"] for r in last}
