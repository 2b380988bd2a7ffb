"""Audit of lost posts and correction of published totals."""

from collections import Counter

from pyspark.sql import functions as F

from hashtide.operators import repair
from hashtide.operators.messages import decoded_records
from hashtide.plans import catalog


def test_audit_explains_the_difference(spark, tiny):
    published = Counter(r["id"] for r in catalog.ingest_job(spark, tiny).collect())
    topic = spark.read.parquet(f"{tiny}/envelopes.parquet")
    messages = {(r["topic"], r["partition"], r["offset"]): r["id"] for r in decoded_records(topic, *repair.POSITION).collect()}
    found = Counter(messages.values())
    want = {i: (published[i], found[i]) for i in published.keys() | found.keys() if published[i] != found[i]}
    assert {r["id"]: (r["expected"], r["published"]) for r in catalog.publish_loss_audit(spark, tiny).collect()} == want


def test_corrections_leave_nothing_to_correct(spark, tiny):
    topic, sent = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("envelopes", "count_messages"))
    fixes = catalog.republish_corrected_counts(spark, tiny)
    assert fixes.count() > 0
    later = fixes.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit("hashtag-counts").alias("topic"),
        F.lit(0).alias("partition"), (F.lit(10**16) + F.monotonically_increasing_id()).alias("offset"),
        F.lit("2030-01-01").cast("timestamp").alias("timestamp"), F.lit(1).alias("timestamp_type"),
    )
    assert repair.corrected_counts(topic, sent.unionByName(later)).count() == 0
