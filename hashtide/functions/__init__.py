"""Column expressions used by the operators and jobs."""

from hashtide.functions.columns import (
    author_or_default,
    count_json,
    day_start,
    fold_tag,
    hashtag_texts,
    hashtags_or_empty,
    hour_start,
    to_epoch_millis,
    to_event_time,
    utf8_text,
    window_floor,
)

__all__ = [
    "author_or_default",
    "count_json",
    "day_start",
    "fold_tag",
    "hashtag_texts",
    "hashtags_or_empty",
    "hour_start",
    "to_epoch_millis",
    "to_event_time",
    "utf8_text",
    "window_floor",
]
