"""Hashtag topic clusters from usage profiles and co-occurrence.

Each tag gets a feature vector: its share of
occurrences in each hour of the day (24 values), followed by its share of
co-occurrences with each of the ``hubs`` most connected tags. MLlib's
distributed k-means groups the vectors; tags of one cluster are used at
similar times and next to the same hubs. The clusters are fitted on tags with
enough occurrences for a steady profile; every tag is then put in the nearest.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashtide.checkpoints import checkpoint_root
from hashtide.operators.counts import occurrences
from hashtide.operators.graph import hashtag_cooccurrence
from hashtide.schemas import DAY_MS, HOUR_MS


def tag_features(envelopes: DataFrame, hubs: int = 16) -> DataFrame:
    """``hashtag, occurrences, features`` (an array of 24 + ``hubs`` shares)."""
    occ = occurrences(envelopes).select("hashtag", (F.pmod("dt", F.lit(DAY_MS)) / HOUR_MS).cast("int").alias("h"))
    per_hour = occ.groupBy("hashtag", "h").agg(F.count(F.lit(1)).alias("n"))
    totals = per_hour.groupBy("hashtag").agg(F.sum("n").alias("occurrences"))
    profile = (
        per_hour.join(totals, "hashtag")
        .groupBy("hashtag", "occurrences")
        .agg(F.map_from_entries(F.collect_list(F.struct("h", F.col("n") / F.col("occurrences")))).alias("m"))
        .select("hashtag", "occurrences", F.transform(F.sequence(F.lit(0), F.lit(23)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0))).alias("hours"))
    )
    co = hashtag_cooccurrence(envelopes)
    both = co.select(F.col("tag_a").alias("tag"), F.col("tag_b").alias("other"), "records").unionByName(
        co.select(F.col("tag_b").alias("tag"), F.col("tag_a").alias("other"), "records")
    )
    hub_list = (
        both.groupBy("tag").agg(F.sum("records").alias("w")).orderBy(F.col("w").desc(), "tag").limit(hubs)
        .select(F.col("tag").alias("other"), "w")
        .select("other", F.row_number().over(Window.orderBy(F.col("w").desc(), "other")).alias("slot"))
    )
    links = both.join(F.broadcast(hub_list), "other").groupBy("tag").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("slot") - 1, F.col("records").cast("double")))).alias("m"),
        F.sum("records").alias("w"),
    )
    linked = links.select(
        F.col("tag").alias("hashtag"),
        F.transform(F.sequence(F.lit(0), F.lit(hubs - 1)), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)) / F.col("w")).alias("hub"),
    )
    zeros = F.array_repeat(F.lit(0.0), hubs)
    return profile.join(linked, "hashtag", "left").select(
        "hashtag", "occurrences", F.concat("hours", F.coalesce("hub", zeros)).alias("features")
    )


def hashtag_topic_clusters(envelopes: DataFrame, k: int = 8, min_occurrences: int = 20, hubs: int = 16, seed: int = 7) -> DataFrame:
    """``hashtag, topic, occurrences`` for every tag; those with ``min_occurrences`` shape the topics."""
    feats = tag_features(envelopes, hubs).select("hashtag", "occurrences", array_to_vector("features").alias("features"))
    checkpoint_root(envelopes.sparkSession)
    feats = feats.checkpoint()
    frequent = feats.where(F.col("occurrences") >= min_occurrences)
    n = frequent.count()
    if n == 0:
        return feats.select("hashtag", F.lit(0).alias("topic"), "occurrences")
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="topic").fit(frequent)
    return model.transform(feats).select("hashtag", F.col("topic").cast("int").alias("topic"), "occurrences")
