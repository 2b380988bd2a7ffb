"""Prepare a text corpus for training: filter, deduplicate, mix and encode its documents.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
returns the documents it keeps, with the same columns; the last one returns
token ids. Between steps the documents are written as Parquet, so each step
reads a plain table and a failure repeats one step.

    python corpus_pipeline.py FOLDER OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from hashtide.checkpoints import stored
from hashtide.llm.byte_bpe import encode_documents
from hashtide.llm.near_lines import remove_repeated_lines
from hashtide.llm.quality_outliers import keep_good_documents
from hashtide.llm.simhash_links import drop_near_duplicates
from hashtide.llm.source_mixing import mixed_documents


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or are outliers among their kind."""
    return keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines seen earlier; documents of which nothing is left go, and ``n_chars`` follows the text."""
    kept = remove_repeated_lines(docs).where("n_removed = 0 or text rlike '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'")
    columns = [f"`{c}`" if c != "n_chars" else "cast(char_length(text) as bigint) as n_chars" for c in docs.columns]
    return kept.selectExpr(*columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, until sources meet their weights. None is lost."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("filter quality", filter_quality),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
