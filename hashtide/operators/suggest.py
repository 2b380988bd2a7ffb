"""Suggest hashtags for posts from the words of their text.

Training counts, over tagged posts, how often each word appears with each
tag and scores the pair by a shrunk pointwise mutual information,
``log((n_wt + b) / (e_wt + b))`` with ``e_wt = n_w n_t / n`` the count
expected by chance: ``b`` pseudo-counts pull weak evidence towards zero, so
pairs seen together a few times by accident add little. Pairs below
``min_lift`` are dropped. The ``#tag`` tokens are removed
from the text first, so a post never teaches its own tags back.

A post's score for a tag is the tag's log prior ``log P(tag)`` plus the
association scores of the post's words with it. Candidates are the tags
linked to the post's words plus the ``k`` most frequent tags: a tag with no
linked word scores its prior alone, so it can never rank above those ``k``,
and the top ``k`` are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashtide.functions.columns import hashtag_texts

_WORD = r"[\p{L}\p{N}_]{2,}"


def post_words(text: str = "text"):
    """Distinct lower-case words of a post, with its ``#tag`` tokens removed."""
    cleaned = F.regexp_replace(F.lower(F.col(text)), r"#[\p{L}\p{N}_]+", " ")
    return F.array_distinct(F.regexp_extract_all(cleaned, F.lit(f"({_WORD})"), 1))


def post_tags(entities: str = "hashtag_entities"):
    """Distinct non-null tag texts of a post (exact strings)."""
    return F.array_distinct(F.filter(hashtag_texts(entities), lambda t: t.isNotNull()))


def train(statuses: DataFrame, min_lift: float = 1.5, shrink: float = 10.0) -> DataFrame:
    """Word-tag association scores ``word, hashtag, score`` learned from tagged statuses."""
    posts = statuses.select(post_words().alias("words"), post_tags().alias("tags")).where(
        (F.size("words") > 0) & (F.size("tags") > 0)
    )
    n = posts.agg(F.count(F.lit(1)).alias("n")).scalar()
    words = posts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_w"))
    tags = posts.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_t"))
    pairs = (
        posts.select(F.explode("words").alias("word"), "tags")
        .select("word", F.explode("tags").alias("hashtag"))
        .groupBy("word", "hashtag")
        .agg(F.count(F.lit(1)).alias("n_wt"))
        # Rarer pairs cannot reach min_lift, whatever is expected of them.
        .where(F.col("n_wt") > F.lit((min_lift - 1) * shrink))
    )
    expected = F.col("n_w") * F.col("n_t") / n
    score = F.log((F.col("n_wt") + F.lit(shrink)) / (expected + F.lit(shrink)))
    return (
        pairs.join(words, "word").join(tags, "hashtag")
        .select("word", "hashtag", score.alias("score"))
        .where(F.col("score") > F.lit(math.log(min_lift)))
    )


def tag_priors(statuses: DataFrame) -> DataFrame:
    """``hashtag, prior``: log of the share of tagged posts carrying each tag."""
    posts = statuses.select(post_tags().alias("tags")).where(F.size("tags") > 0)
    n = posts.agg(F.count(F.lit(1)).alias("n")).scalar()
    return posts.select(F.explode("tags").alias("hashtag")).groupBy("hashtag").agg(
        F.log(F.count(F.lit(1)) / n).alias("prior")
    )


def suggest(model: DataFrame, priors: DataFrame, statuses: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` suggested tags per status: ``id, received_at, suggested`` (best first)."""
    post = ["id", "received_at"]
    ranked = F.struct((-F.col("score")).alias("cost"), "hashtag")
    linked = (
        statuses.select(*post, F.explode_outer(post_words()).alias("word"))
        .join(model.join(priors, "hashtag"), "word", "left")
        .groupBy(*post, "hashtag")
        .agg((F.max("prior") + F.sum("score")).alias("score"))
        .groupBy(*post)
        .agg(F.collect_list(F.when(F.col("hashtag").isNotNull(), ranked)).alias("linked"))
    )
    # The k most frequent tags, one short list for all posts.
    popular = priors.orderBy(F.col("prior").desc(), "hashtag").limit(k).withColumnRenamed("prior", "score")
    popular = popular.agg(F.collect_list(ranked)).scalar()
    others = F.filter("popular", lambda p: ~F.exists("linked", lambda t: t["hashtag"] == p["hashtag"]))
    best = F.slice(F.array_sort(F.concat("linked", others)), 1, k)
    return linked.withColumn("popular", popular).select(*post, F.transform(best, lambda t: t["hashtag"]).alias("suggested"))


def untagged(statuses: DataFrame) -> DataFrame:
    """Statuses without any hashtag entity."""
    return statuses.where(F.size(F.coalesce("hashtag_entities", F.array())) == 0)


def tagged(statuses: DataFrame) -> DataFrame:
    """Statuses with at least one hashtag entity."""
    return statuses.where(F.size(F.coalesce("hashtag_entities", F.array())) > 0)


def hashtag_suggester(statuses: DataFrame, k: int = 3) -> DataFrame:
    """Train on the tagged statuses and suggest ``k`` tags for each untagged one."""
    training = tagged(statuses)
    return suggest(train(training), tag_priors(training), untagged(statuses), k)
