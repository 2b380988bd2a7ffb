"""The operators applied to the tables of a corpus folder, with production settings.

Every function takes a session and the folder that holds the tables
(``documents``, ``pages``, ``embeddings``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hashtide.llm import byte_bpe, licence_scan, main_text, metric_tree, near_lines, phrases, quality_outliers
from hashtide.llm import repeated_passages, simhash_links, source_mixing, url_filter, vector_graph, whitening

# Host and path rules that decide before the language model does.
URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


# Compressed documents per range of hashes: some 500 MB of text.
RANGE_BYTES = 128 << 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _stored_bytes(spark: SparkSession, folder: str, name: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of 20 or more words seen earlier, and a digest of the rest."""
    ranges = _stored_bytes(spark, folder, "documents") // RANGE_BYTES + 1
    return repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"), keep_text=False, ranges=ranges)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, with digests of its ids and of the text decoded from them."""
    return byte_bpe.encoding_digests(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of each document and whether the robust outlier rule keeps it."""
    return quality_outliers.judge_quality(_table(spark, folder, "documents"))


def nearest_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return vector_graph.nearest_vectors(_table(spark, folder, "embeddings"), "vec_id % 20 = 0", count=20)


def source_mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to read in which pass so that sources meet their temperature weights."""
    return source_mixing.mix_sources(_table(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that occur earlier, exactly or within two edits, and the text without them."""
    kept = near_lines.remove_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def main_text_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the character model."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Licences recognised in each document that holds licence sentences."""
    return licence_scan.scan_licences(_table(spark, folder, "documents"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the near-duplicate group it belongs to."""
    return simhash_links.simhash_groups(_table(spark, folder, "documents"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's coordinates along the four leading components, scaled to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of two or three words in each language."""
    return phrases.collocations(_table(spark, folder, "documents"))


def exact_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by whole-number inner product, of every fiftieth vector."""
    return metric_tree.exact_nearest(_table(spark, folder, "embeddings"), "vec_id % 50 = 0", count=5)
