"""Transforms and reports over landed raw statuses.

The ingest path is ``track_filter -> tagged_filter -> record_projection ->
required_fields``; the remaining functions report on the feed itself
(duplicates, arrival delay, keyword hits, stage survival).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.functions.columns import author_or_default, hashtag_texts, hour_start, day_start, to_epoch_millis
from hashtide.functions.keywords import (
    keyword_anchor,
    matched_keywords,
    mentions_keyword,
    normalize_keywords,
    text_anchors,
    trimmed_keyword,
    whole_word_pattern,
)
from hashtide.schemas import DEFAULT_KEYWORDS, UNKNOWN_AUTHOR

# A status later than this after its creation time misses the count job's watermark.
LATENESS_ALLOWANCE_S = 5400


def track_filter(statuses: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Statuses whose text mentions a keyword as a whole word, ignoring case."""
    return statuses.where(mentions_keyword("text", list(keywords)))


def tracked_keywords(terms: DataFrame, list_name: str = "default") -> DataFrame:
    """Active terms of one list as ``keyword``: trimmed, lower case, blank ones and duplicates dropped."""
    return (
        terms.where((F.col("list_name") == list_name) & F.col("active"))
        .select(trimmed_keyword("term").alias("keyword"))
        .where(F.col("keyword") != "")
        .distinct()
    )


def track_filter_by_list(statuses: DataFrame, terms: DataFrame, list_name: str = "default", pattern_terms: int = 1000) -> DataFrame:
    """Statuses matching an active term of a named list, with the terms they match.

    Up to ``pattern_terms`` keywords are matched as patterns where the posts
    are read. Longer lists are joined to the posts on a word first.
    """
    keywords = tracked_keywords(terms, list_name)
    first = [r.keyword for r in keywords.limit(pattern_terms + 1).collect()]
    if len(first) > pattern_terms:
        return _track_by_word(statuses, keywords)
    first = normalize_keywords(first)
    return (
        statuses.where(mentions_keyword("text", first))
        .select("id", "received_at", matched_keywords("text", first).alias("matched"))
    )


def _track_by_word(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Keyword matches found by joining each post's words with one word of each keyword, then checked in full."""
    row = ["id", "received_at", "text"]
    posts = statuses.where(F.col("text").isNotNull()).groupBy(*row).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    found = (
        posts.withColumn("anchor", F.explode(text_anchors("text")))
        .join(keywords.withColumn("anchor", keyword_anchor("keyword")), "anchor")
        .where(F.rlike("text", whole_word_pattern("keyword")))
    )
    return (
        found.groupBy(*row, "copies")
        .agg(F.array_sort(F.collect_set("keyword")).alias("matched"))
        .select("id", "received_at", "matched", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("id", "received_at", "matched")
    )


def tagged_filter(statuses: DataFrame) -> DataFrame:
    """Statuses with at least one hashtag entity (even one whose text is null)."""
    return statuses.where(F.size(F.coalesce("hashtag_entities", F.array())) > 0)


def record_projection(statuses: DataFrame) -> DataFrame:
    """Author plus the four record fields; ``received_at`` identifies the source row."""
    return statuses.select(
        author_or_default("user").alias("author"),
        to_epoch_millis("created_at").alias("dt"),
        "id",
        "text",
        hashtag_texts("hashtag_entities").alias("hashtags"),
        "received_at",
    )


def rejection_reason(records: DataFrame | None = None):
    """First missing field of a projected record, or null when it is complete."""
    return (
        F.when(F.col("dt").isNull(), F.lit("missing_dt"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("text").isNull(), F.lit("missing_text"))
        .when(F.col("hashtags").isNull(), F.lit("missing_hashtags"))
        .when(F.exists("hashtags", lambda t: t.isNull()), F.lit("null_hashtag"))
    )


def required_fields(records: DataFrame) -> DataFrame:
    """Every projected record with ``valid`` and the first failing field as ``reason``."""
    reason = rejection_reason()
    return records.select("id", "received_at", reason.isNull().alias("valid"), reason.alias("reason"))


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, rejected records with a ``reason`` column)."""
    marked = records.withColumn("reason", rejection_reason())
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def publishable_records(statuses: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """The records the ingest job publishes: tracked, tagged and complete.

    Both filters run on the raw status ahead of projection so they sit next
    to the scan; repeated deliveries each stay.
    """
    records = record_projection(tagged_filter(track_filter(statuses, keywords)))
    valid, _ = split_valid(records)
    return valid


def dedup_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status id, taken from its earliest delivery.

    A single aggregation keyed by id with a map-side ``min_by``, so repeated
    deliveries collapse before the shuffle.
    """
    first = F.min_by(F.struct("received_at", "created_at", "text"), "received_at")
    return statuses.groupBy("id").agg(first.alias("r")).select("id", "r.received_at", "r.created_at", "r.text")


def duplicate_delivery_report(statuses: DataFrame) -> DataFrame:
    """Ids delivered more than once: deliveries, first and last arrival, exact copies.

    Rows are compared by a SHA-256 of their canonical JSON (nulls and
    microseconds included), so only small keys are shuffled. The first
    aggregation collapses exact copies map-side; the second is keyed by id.
    """
    fingerprint = F.sha2(
        F.to_json(
            F.struct(*[F.col(c) for c in statuses.columns]),
            {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
        ),
        256,
    )
    per_row = statuses.groupBy("id", fingerprint.alias("row")).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("lo"), F.max("received_at").alias("hi")
    )
    return (
        per_row.groupBy("id")
        .agg(
            F.sum("n").alias("deliveries"),
            F.min("lo").alias("first_received"),
            F.max("hi").alias("last_received"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("deliveries") > 1)
        .select("id", "deliveries", "first_received", "last_received", (F.col("deliveries") - F.col("distinct_rows")).alias("exact_copies"))
    )


def _delay_seconds():
    return (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1e6


def arrival_delay_report(statuses: DataFrame) -> DataFrame:
    """Per hour of creation: statuses, late ones (> 90 min), early ones (< 0), max delay."""
    delay = _delay_seconds()
    return (
        statuses.where(F.col("created_at").isNotNull())
        .groupBy(hour_start("created_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("statuses"),
            F.count(F.when(delay > LATENESS_ALLOWANCE_S, 1)).alias("late"),
            F.count(F.when(delay < 0, 1)).alias("early"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def arrival_delay_quantiles(statuses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of arrival delay per UTC day of creation.

    ``percentile_approx`` keeps a bounded summary per day; its rank error is
    at most n / accuracy, and every answer is a delay found in the data.
    """
    q = F.percentile_approx(_delay_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (
        statuses.where(F.col("created_at").isNotNull())
        .groupBy(day_start("created_at").alias("day"))
        .agg(q.alias("q"))
        .select("day", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"))
    )


def keyword_match_counts(statuses: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Per hour of creation and keyword, the statuses that mention it (once per status)."""
    keywords = list(keywords)
    return (
        statuses.where(F.col("created_at").isNotNull())
        .select(hour_start("created_at").alias("window_start"), F.explode(matched_keywords("text", keywords)).alias("keyword"))
        .groupBy("window_start", "keyword")
        .agg(F.count(F.lit(1)).alias("statuses"))
    )


def ingest_funnel_report(statuses: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Per hour of arrival, how many statuses survive each ingest stage.

    One pass: each stage is a flag on the row and the report is a single
    aggregation of those flags.
    """
    matched = mentions_keyword("text", list(keywords))
    tagged = matched & (F.size(F.coalesce("hashtag_entities", F.array())) > 0)
    projected = statuses.select(
        "received_at", matched.alias("m"), tagged.alias("t"), author_or_default("user").alias("author"),
        to_epoch_millis("created_at").alias("dt"), "id", "text", hashtag_texts("hashtag_entities").alias("hashtags"),
    )
    published = F.col("t") & rejection_reason().isNull()
    return projected.groupBy(hour_start("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count(F.when(F.col("m"), 1)).alias("matched"),
        F.count(F.when(F.col("t"), 1)).alias("tagged"),
        F.count(F.when(published, 1)).alias("published"),
        F.count(F.when(published & (F.col("author") == UNKNOWN_AUTHOR), 1)).alias("unknown_author"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL (over a view named ``statuses``) stating what the
# status queries return; tests compare the Spark queries with it.

_KEYWORD_RE = r"(^|[^\p{L}\p{N}_])(big|data|ai|machine|learning|course)($|[^\p{L}\p{N}_])"
_HOUR = "make_timestamp(epoch_us({c}) // 3600000000 * 3600000000)"
_TEXTS = "list_transform(hashtag_entities, lambda e: e.text)"
_AUTHOR = "coalesce(\"user\".name, 'unknown')"
_REASON = f"""CASE WHEN created_at IS NULL THEN 'missing_dt' WHEN id IS NULL THEN 'missing_id'
     WHEN text IS NULL THEN 'missing_text' WHEN hashtag_entities IS NULL THEN 'missing_hashtags'
     WHEN len(list_filter(hashtag_entities, lambda e: e.text IS NULL)) > 0 THEN 'null_hashtag' END"""
_TRACKED = f"regexp_matches(lower(text), '{_KEYWORD_RE}')"

TRACK_FILTER_SQL = f"SELECT id, received_at, text FROM statuses WHERE {_TRACKED}"

TAGGED_FILTER_SQL = "SELECT id, received_at, CAST(len(hashtag_entities) AS INTEGER) AS tags FROM statuses WHERE len(hashtag_entities) > 0"

AUTHOR_OR_DEFAULT_SQL = f"SELECT id, received_at, {_AUTHOR} AS author FROM statuses"

TO_EPOCH_MILLIS_SQL = "SELECT id, received_at, epoch_ms(created_at) AS dt FROM statuses"

HASHTAG_TEXTS_SQL = f"SELECT id, received_at, {_TEXTS} AS hashtags FROM statuses"

HASHTAGS_OR_EMPTY_SQL = f"SELECT id, received_at, coalesce({_TEXTS}, CAST([] AS VARCHAR[])) AS hashtags FROM statuses"

STATUS_SOURCE_SQL = f"""SELECT id, created_at, text, "user".name AS user_name, {_TEXTS} AS hashtag_texts, received_at
FROM statuses"""

RECORD_PROJECTION_SQL = f"""SELECT {_AUTHOR} AS author, epoch_ms(created_at) AS dt, id, text, {_TEXTS} AS hashtags, received_at
FROM statuses"""

REQUIRED_FIELDS_SQL = f"SELECT id, received_at, ({_REASON}) IS NULL AS valid, {_REASON} AS reason FROM statuses"

STATUS_HOURLY_HASHTAG_COUNTS_SQL = f"""SELECT {_HOUR.format(c="created_at")} AS window_start,
       {_HOUR.format(c="created_at")} + INTERVAL 1 HOUR AS window_end, hashtag, count(*) AS count
FROM (SELECT created_at, unnest({_TEXTS}) AS hashtag FROM statuses WHERE created_at IS NOT NULL)
WHERE hashtag IS NOT NULL GROUP BY ALL"""

END_TO_END_HOURLY_COUNTS_SQL = f"""SELECT make_timestamp(dt // 3600000 * 3600000 * 1000) AS window_start,
       make_timestamp(dt // 3600000 * 3600000 * 1000) + INTERVAL 1 HOUR AS window_end, hashtag, count(*) AS count
FROM (SELECT epoch_ms(created_at) AS dt, unnest({_TEXTS}) AS hashtag FROM statuses
      WHERE {_TRACKED} AND len(hashtag_entities) > 0 AND ({_REASON}) IS NULL)
GROUP BY ALL"""

ARRIVAL_DELAY_REPORT_SQL = f"""SELECT {_HOUR.format(c="created_at")} AS hour, count(*) AS statuses,
       count(*) FILTER (WHERE d > 5400) AS late, count(*) FILTER (WHERE d < 0) AS early, max(d) AS max_delay_s
FROM (SELECT created_at, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS d FROM statuses WHERE created_at IS NOT NULL)
GROUP BY ALL"""

KEYWORD_MATCH_COUNTS_SQL = f"""SELECT {_HOUR.format(c="created_at")} AS window_start, k AS keyword, count(*) AS statuses
FROM statuses, (VALUES ('big'), ('data'), ('ai'), ('machine'), ('learning'), ('course')) AS kw(k)
WHERE created_at IS NOT NULL AND regexp_matches(lower(text), '(^|[^\\p{{L}}\\p{{N}}_])' || k || '($|[^\\p{{L}}\\p{{N}}_])')
GROUP BY ALL"""

INGEST_FUNNEL_REPORT_SQL = f"""SELECT {_HOUR.format(c="received_at")} AS hour, count(*) AS landed,
       count(*) FILTER (WHERE m) AS matched, count(*) FILTER (WHERE m AND t) AS tagged,
       count(*) FILTER (WHERE m AND t AND ok) AS published,
       count(*) FILTER (WHERE m AND t AND ok AND {_AUTHOR} = 'unknown') AS unknown_author
FROM (SELECT *, coalesce({_TRACKED}, false) AS m, coalesce(len(hashtag_entities) > 0, false) AS t,
             ({_REASON}) IS NULL AS ok FROM statuses)
GROUP BY ALL"""

DUPLICATE_DELIVERY_REPORT_SQL = """SELECT id, count(*) AS deliveries, min(received_at) AS first_received,
       max(received_at) AS last_received, count(*) - count(DISTINCT s) AS exact_copies
FROM (SELECT id, received_at, statuses AS s FROM statuses)
GROUP BY id HAVING count(*) > 1"""
