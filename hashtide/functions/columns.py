"""Scalar column functions.

All of them are built-in Spark expressions except ``fold_tag``, which needs
Unicode normalization and runs as an Arrow-batched UDF.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashtide.schemas import UNKNOWN_AUTHOR

# Workers may not have this package on their path; ship the fold UDF by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range a Spark timestamp can hold.
MIN_EVENT_MS = -62_135_596_800_000
MAX_EVENT_MS = 253_402_300_799_999

_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def author_or_default(user: Column | str = "user") -> Column:
    """The user's name, or ``unknown`` when the user or the name is null.

    An empty name stays empty; nothing is trimmed or folded.
    """
    return F.coalesce(_col(user).getField("name"), F.lit(UNKNOWN_AUTHOR))


def to_epoch_millis(ts: Column | str = "created_at") -> Column:
    """Milliseconds since the epoch of a timestamp, rounded down; null stays null."""
    return F.unix_millis(_col(ts))


def to_event_time(dt: Column | str = "dt") -> Column:
    """Epoch milliseconds to a timestamp; null outside years 1-9999.

    The guard keeps a hostile ``dt`` from failing the task with an overflow.
    """
    dt = _col(dt)
    return F.when(dt.between(MIN_EVENT_MS, MAX_EVENT_MS), F.timestamp_millis(dt))


def window_floor(ts: Column | str, length_us: int) -> Column:
    """Start of the epoch-aligned window of ``length_us`` microseconds holding ``ts``.

    Uses a positive modulus so instants before 1970 round down as well, and
    does not depend on the session time zone.
    """
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(length_us)))


def hour_start(ts: Column | str) -> Column:
    """The UTC hour holding ``ts``."""
    return window_floor(ts, 3_600_000_000)


def day_start(ts: Column | str) -> Column:
    """The UTC calendar day holding ``ts``, as a DATE, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86_400).cast("int"))


def hashtag_texts(entities: Column | str = "hashtag_entities") -> Column:
    """Entity list to the list of its texts, keeping order, case, repeats and nulls."""
    return _col(entities).getField("text")


def hashtags_or_empty(tags: Column | str = "hashtags") -> Column:
    """A null tag list becomes the empty list; a present list is unchanged."""
    return F.coalesce(_col(tags), F.array().cast("array<string>"))


def utf8_text(raw: Column | str) -> Column:
    """Bytes as UTF-8 text; invalid sequences become U+FFFD and null stays null."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def count_json(hashtag: Column | str, window_start: Column | str, window_end: Column | str, count: Column | str) -> Column:
    """The count message value: ``{"hashtag":..,"window":{"start":..,"end":..},"count":..}``.

    Fields keep that order, bounds render in UTC with milliseconds and a
    ``Z`` suffix, and non-ASCII characters are written as themselves.
    """
    payload = F.struct(
        _col(hashtag).alias("hashtag"),
        F.struct(_col(window_start).alias("start"), _col(window_end).alias("end")).alias("window"),
        _col(count).alias("count"),
    )
    return F.to_json(payload, _JSON_OPTIONS)


@F.arrow_udf(T.StringType())
def _nfc_lower(tags: pa.Array) -> pa.Array:
    import unicodedata

    folded: dict[str, str] = {}
    out = []
    for t in tags.to_pylist():
        if t is None:
            out.append(None)
            continue
        f = folded.get(t)
        if f is None:
            f = folded[t] = unicodedata.normalize("NFC", t).lower()
        out.append(f)
    return pa.array(out, pa.string())


def fold_tag(tag: Column | str) -> Column:
    """Fold a hashtag so case and Unicode form variants compare equal.

    NFC normalization followed by Unicode lower-casing, on Arrow batches;
    each distinct spelling in a batch is folded once. Callers aggregate by
    raw spelling first, so the fold sees few rows.
    """
    return _nfc_lower(_col(tag))
