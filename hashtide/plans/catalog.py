"""Named queries over a folder of tables.

Each function takes a SparkSession and a folder holding the tables as
``<name>.parquet`` (``statuses``, ``envelopes``, ``count_messages``,
``track_terms``) and returns a DataFrame; nothing is collected. Queries that
write before reading back use a fresh folder under the session's
``spark.checkpoint.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashtide.checkpoints import scratch_path, stored
from hashtide.functions.columns import (
    author_or_default as _author,
    count_json as _count_json,
    hashtag_texts as _hashtag_texts,
    hashtags_or_empty as _hashtags_or_empty,
    to_epoch_millis as _to_epoch_millis,
    to_event_time as _to_event_time,
)
from hashtide.operators import changelog, counts, forecast, graph, lag, lateness, messages, repair, sessions, sketches, statuses, suggest, topics, topics_model
from hashtide.plans import jobs, rewrites
from hashtide.sources import tables
from hashtide.streaming import compaction
from hashtide.streaming.sinks import read_keyed_topic, write_keyed_topic


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _statuses(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_statuses(spark, _path(folder, "statuses"))


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_envelopes(spark, _path(folder, "envelopes"))


def _count_messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_count_messages(spark, _path(folder, "count_messages"))


# ------------------------------------------------------------------ statuses


def status_source(spark: SparkSession, folder: str) -> DataFrame:
    return tables.status_source(spark, _path(folder, "statuses"))


def track_filter(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.track_filter(_statuses(spark, folder)).select("id", "received_at", "text")


def track_filter_by_list(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    terms = tables.read_track_terms(spark, _path(folder, "track_terms"))
    return statuses.track_filter_by_list(_statuses(spark, folder), terms, list_name)


def tagged_filter(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.tagged_filter(_statuses(spark, folder)).select(
        "id", "received_at", F.size("hashtag_entities").alias("tags")
    )


def record_projection(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.record_projection(_statuses(spark, folder))


def required_fields(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.required_fields(statuses.record_projection(_statuses(spark, folder)))


def author_or_default(spark: SparkSession, folder: str) -> DataFrame:
    return _statuses(spark, folder).select("id", "received_at", _author("user").alias("author"))


def to_epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    return _statuses(spark, folder).select("id", "received_at", _to_epoch_millis("created_at").alias("dt"))


def hashtag_texts(spark: SparkSession, folder: str) -> DataFrame:
    return _statuses(spark, folder).select("id", "received_at", _hashtag_texts("hashtag_entities").alias("hashtags"))


def hashtags_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    return _statuses(spark, folder).select(
        "id", "received_at", _hashtags_or_empty(_hashtag_texts("hashtag_entities")).alias("hashtags")
    )


def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the ingest stream until it has caught up and returns the envelopes it published."""
    topic, ck = scratch_path(spark, "ingest-topic"), scratch_path(spark, "ingest-checkpoint")
    rejects, metrics = scratch_path(spark, "ingest-rejects"), scratch_path(spark, "ingest-metrics")
    jobs.run_ingest(
        spark, _path(folder, "statuses*"), topic, ck, quarantine_path=rejects, metrics_path=metrics
    ).awaitTermination()
    columns = "id bigint, received_at timestamp, key binary, value binary"
    return spark.read.schema(columns).parquet(topic).select("id", "received_at", "key", "value")


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = statuses.split_valid(statuses.record_projection(_statuses(spark, folder)))
    return messages.encode_records(valid)


def record_sink(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    out = scratch_path(spark, "record-sink")
    write_keyed_topic(jobs.ingest_job(_statuses(spark, folder)), out, partitions)
    return read_keyed_topic(spark, out)


def dedup_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.dedup_statuses(_statuses(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    # Every column takes part in "same row", so read the full table.
    return statuses.duplicate_delivery_report(spark.read.parquet(_path(folder, "statuses")))


def arrival_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.arrival_delay_report(_statuses(spark, folder))


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.arrival_delay_quantiles(_statuses(spark, folder))


def keyword_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.keyword_match_counts(_statuses(spark, folder))


def hashtag_suggester(spark: SparkSession, folder: str) -> DataFrame:
    return suggest.hashtag_suggester(_statuses(spark, folder))


def ingest_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return statuses.ingest_funnel_report(_statuses(spark, folder))


def status_hourly_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.status_hourly_hashtag_counts(_statuses(spark, folder))


def end_to_end_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.record_hourly_counts(statuses.publishable_records(_statuses(spark, folder)))


# ------------------------------------------------------------------ envelopes


def envelope_projection(spark: SparkSession, folder: str) -> DataFrame:
    return messages.envelope_projection(_envelopes(spark, folder))


def split_frames(spark: SparkSession, folder: str) -> DataFrame:
    return messages.split_frames(_envelopes(spark, folder))


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_records(_envelopes(spark, folder))


def corrupt_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return messages.corrupt_fallback(_envelopes(spark, folder))


def frame_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return messages.frame_round_trip(_envelopes(spark, folder))


def quarantine_corrupt_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Writes decodable records and the quarantine apart; returns the quarantine read back."""
    good, bad = messages.split_quarantine(stored(messages.with_decoded(_envelopes(spark, folder)), "decoded-topic"))
    good.write.parquet(scratch_path(spark, "decoded"))
    bad_path = scratch_path(spark, "quarantine")
    bad.write.parquet(bad_path)
    return spark.read.schema("partition int, offset bigint, key binary, value binary, error string").parquet(bad_path)


def corrupt_frame_report(spark: SparkSession, folder: str) -> DataFrame:
    return messages.corrupt_frame_report(_envelopes(spark, folder))


def schema_id_report(spark: SparkSession, folder: str) -> DataFrame:
    return messages.schema_id_report(_envelopes(spark, folder))


def to_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_records(_envelopes(spark, folder)).select("partition", "offset", _to_event_time("dt").alias("event_time"))


def explode_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return counts.explode_hashtags(_envelopes(spark, folder))


def tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    return counts.tumbling_window(counts.explode_hashtags(_envelopes(spark, folder)))


def hourly_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.hourly_hashtag_counts(_envelopes(spark, folder))


def count_json(spark: SparkSession, folder: str) -> DataFrame:
    hourly = counts.hourly_hashtag_counts(_envelopes(spark, folder))
    return hourly.select(F.col("hashtag").alias("key"), _count_json("hashtag", "window_start", "window_end", "count").alias("value"))


def daily_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.daily_hashtag_counts(_envelopes(spark, folder))


def sliding_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.sliding_window_counts(_envelopes(spark, folder))


def normalized_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.normalized_hourly_counts(_envelopes(spark, folder))


def hashtag_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return counts.hashtag_case_variants(_envelopes(spark, folder))


def distinct_post_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts.distinct_post_hourly_counts(_envelopes(spark, folder))


def hourly_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    return counts.hourly_distinct_authors(_envelopes(spark, folder))


def hashtag_counts_per_author(spark: SparkSession, folder: str) -> DataFrame:
    return counts.hashtag_counts_per_author(_envelopes(spark, folder))


def hashtag_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return counts.hashtag_first_seen(_envelopes(spark, folder))


def hashtag_hour_over_hour(spark: SparkSession, folder: str) -> DataFrame:
    return counts.hashtag_hour_over_hour(counts.hourly_hashtag_counts(_envelopes(spark, folder)))


def hashtag_burst_detection(spark: SparkSession, folder: str) -> DataFrame:
    return counts.hashtag_burst_detection(counts.hourly_hashtag_counts(_envelopes(spark, folder)))


def top_hashtags_per_hour(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return counts.top_hashtags_per_hour(counts.hourly_hashtag_counts(_envelopes(spark, folder)), k)


def author_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    return topics.author_record_counts(_envelopes(spark, folder))


def author_hot_key_salting_report(spark: SparkSession, folder: str) -> DataFrame:
    return topics.author_hot_key_salting_report(_envelopes(spark, folder))


def partition_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    return topics.partition_balance_report(_envelopes(spark, folder))


def hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return graph.hashtag_cooccurrence(_envelopes(spark, folder))


def hashtag_components(spark: SparkSession, folder: str, min_records: int = 5) -> DataFrame:
    return graph.hashtag_components(graph.hashtag_cooccurrence(_envelopes(spark, folder)), min_records)


def hashtag_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.hashtag_rank(graph.hashtag_cooccurrence(_envelopes(spark, folder)))


def approx_distinct_authors_per_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_authors_per_hashtag(_envelopes(spark, folder))


def approx_distinct_hashtags_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_hashtags_per_hour(_envelopes(spark, folder))


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_hashtags(_envelopes(spark, folder))


def hourly_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.seasonal_forecast(forecast.plausible_hourly_counts(_envelopes(spark, folder)))


def hashtag_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return topics_model.hashtag_topic_clusters(_envelopes(spark, folder))


def author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.author_sessions(_envelopes(spark, folder))


def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.watermark_trace(_envelopes(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.late_arrival_report(_envelopes(spark, folder))


def watermark_late_data(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.watermark_late_data(_envelopes(spark, folder))


def lateness_allowance_report(spark: SparkSession, folder: str) -> DataFrame:
    return lateness.lateness_allowance_report(_envelopes(spark, folder))


def backfill_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "backfill")
    jobs.backfill_daily_partitions(_envelopes(spark, folder), out)
    return jobs.read_backfill(spark, out)


def author_erasure_job(spark: SparkSession, folder: str, authors: tuple[str, ...] = ("Signal Digest",)) -> DataFrame:
    """Corrected totals after writing statuses and topic without these authors to a fresh folder."""
    out = scratch_path(spark, "erasure")
    rewrites.erase_authors(spark, _path(folder, "statuses"), _path(folder, "envelopes"), authors, out)
    return rewrites.read_corrections(spark, out)


def topic_migration_job(spark: SparkSession, folder: str, partitions: int = 8, schema_id: int = 1) -> DataFrame:
    """The topic moved to a fresh folder with other partitions, and read back."""
    out = scratch_path(spark, "migrated-topic")
    rewrites.migrate_topic(spark, _path(folder, "envelopes"), out, partitions, schema_id)
    return rewrites.read_migrated(spark, out).select(
        "old_topic", "old_partition", "old_offset", "timestamp", "key", "value", "partition", F.col("offset").alias("position")
    )


# ------------------------------------------------------------------ count messages


def count_message_parse(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.count_message_parse(_count_messages(spark, folder)).drop("timestamp")


def latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.latest_counts(_count_messages(spark, folder))


def count_topic_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """The output topic compacted into a fresh folder and read back."""
    out = scratch_path(spark, "compacted")
    compaction.compact(_count_messages(spark, folder), out)
    return compaction.read_snapshot(spark, out)


def published_totals_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history of published totals, written as a table and read back."""
    return stored(changelog.published_totals_history(changelog.published_points(_count_messages(spark, folder))), "totals-history")


def changelog_regressions(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.changelog_regressions(_count_messages(spark, folder))


def count_message_lag(spark: SparkSession, folder: str) -> DataFrame:
    return lag.count_message_lag(_count_messages(spark, folder), _envelopes(spark, folder))


def publish_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    return repair.publish_loss_audit(jobs.ingest_job(_statuses(spark, folder)), _envelopes(spark, folder))


def republish_corrected_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections, after writing them as count messages to a topic folder."""
    corrections = stored(repair.corrected_counts(_envelopes(spark, folder), _count_messages(spark, folder)), "corrections")
    messages = corrections.select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
    write_keyed_topic(messages, scratch_path(spark, "corrected-counts"), partitions=6)
    return corrections


def reconcile_changelog_with_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.reconcile(
        changelog.latest_counts(_count_messages(spark, folder)), counts.hourly_hashtag_counts(_envelopes(spark, folder))
    )



# DuckDB SQL stating what some queries return, over views named after the tables.
ORACLE_SQL: dict[str, str] = {
    "track_filter": statuses.TRACK_FILTER_SQL,
    "tagged_filter": statuses.TAGGED_FILTER_SQL,
    "author_or_default": statuses.AUTHOR_OR_DEFAULT_SQL,
    "to_epoch_millis": statuses.TO_EPOCH_MILLIS_SQL,
    "hashtag_texts": statuses.HASHTAG_TEXTS_SQL,
    "hashtags_or_empty": statuses.HASHTAGS_OR_EMPTY_SQL,
    "status_source": statuses.STATUS_SOURCE_SQL,
    "record_projection": statuses.RECORD_PROJECTION_SQL,
    "required_fields": statuses.REQUIRED_FIELDS_SQL,
    "status_hourly_hashtag_counts": statuses.STATUS_HOURLY_HASHTAG_COUNTS_SQL,
    "end_to_end_hourly_counts": statuses.END_TO_END_HOURLY_COUNTS_SQL,
    "arrival_delay_report": statuses.ARRIVAL_DELAY_REPORT_SQL,
    "keyword_match_counts": statuses.KEYWORD_MATCH_COUNTS_SQL,
    "ingest_funnel_report": statuses.INGEST_FUNNEL_REPORT_SQL,
    "duplicate_delivery_report": statuses.DUPLICATE_DELIVERY_REPORT_SQL,
    "split_frames": messages.SPLIT_FRAMES_SQL,
}
