"""Explicit-schema readers for the tables and streams the jobs consume."""

from hashtide.sources.tables import (
    kafka_topic,
    open_topic,
    read_count_messages,
    read_envelopes,
    read_statuses,
    read_track_terms,
    status_source,
    topic_source,
)

__all__ = [
    "kafka_topic",
    "open_topic",
    "read_count_messages",
    "read_envelopes",
    "read_statuses",
    "read_track_terms",
    "status_source",
    "topic_source",
]
