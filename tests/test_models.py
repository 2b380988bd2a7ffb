"""Suggester, forecast and topic clusters, judged on held-out data."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hashtide.operators import counts, forecast, suggest, topics_model
from hashtide.sources.tables import read_envelopes, read_statuses


def test_suggester_beats_popularity_on_held_out_posts(spark, small):
    statuses = read_statuses(spark, f"{small}/statuses.parquet")
    tagged = suggest.tagged(statuses).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(5)))
    train, test = tagged.where("fold <> 0").drop("fold"), tagged.where("fold = 0").drop("fold")
    model, priors = suggest.train(train), suggest.tag_priors(train)
    got = {(r.id, r.received_at): r.suggested for r in suggest.suggest(model, priors, test).collect()}
    truth = {(r.id, r.received_at): set(r.tags) for r in test.select("id", "received_at", suggest.post_tags().alias("tags")).collect()}
    popular = [t for t, _ in Counter(t for r in train.select(suggest.post_tags().alias("tags")).collect() for t in r.tags).most_common(3)]
    hits = sum(1 for k, tags in truth.items() if tags & set(got.get(k, [])))
    base = sum(1 for tags in truth.values() if tags & set(popular))
    assert len(truth) > 100
    # Word evidence must not make suggestions worse than the popularity prior alone.
    assert hits >= base


def test_suggester_learns_word_tag_links(spark):
    # Made-up posts: "rocket" always comes with #space, "pasta" with #food.
    rows = []
    for i in range(100):
        word, tag = ("rocket launch", "space") if i % 2 else ("pasta dinner", "food")
        rows.append((i, None, f"{word} today {i % 7} #{tag}", None, [(tag,)], None))
    rows.append((100, None, "another rocket", None, [], None))
    from hashtide.schemas import STATUS_SCHEMA

    df = spark.createDataFrame(rows, STATUS_SCHEMA)
    training = suggest.tagged(df)
    got = suggest.suggest(suggest.train(training), suggest.tag_priors(training), suggest.untagged(df), k=1).collect()
    assert [(r.id, r.suggested) for r in got] == [(100, ["space"])]


def test_forecast_beats_zero_on_held_out_day(spark, small):
    hourly = counts.hourly_hashtag_counts(read_envelopes(spark, f"{small}/envelopes.parquet"))
    cut = 1_773_273_600_000  # 2026-03-12T00:00:00Z: history before, the 12th held out
    history = hourly.where(F.unix_millis("window_start") < cut)
    pred = forecast.seasonal_forecast(history, top=10, until_ms=cut).collect()
    assert len(pred) == 240 and all(p.forecast >= 0 for p in pred)
    actual = {(r.hashtag, r.window_start): r["count"] for r in hourly.where(
        (F.unix_millis("window_start") >= cut) & (F.unix_millis("window_start") < cut + 86_400_000)).collect()}
    err = sum(abs(p.forecast - actual.get((p.hashtag, p.window_start), 0)) for p in pred)
    zero = sum(actual.get((p.hashtag, p.window_start), 0) for p in pred)
    assert err < zero


def test_topic_clusters_assign_every_tag(spark, small):
    env = read_envelopes(spark, f"{small}/envelopes.parquet")
    got = topics_model.hashtag_topic_clusters(env, k=4, min_occurrences=20).collect()
    tags = counts.occurrences(env).select("hashtag").distinct().count()
    assert len(got) == tags and {r.topic for r in got} <= {0, 1, 2, 3}
