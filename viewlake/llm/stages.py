"""Corpus cleaning stages. Each takes the Spark session, the documents and their data directory.

Every stage processes all input rows. All but the last preserve the input schema and keep `n_chars`
in sync with the text. See each operator for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from viewlake.llm import bpe, decontamination, jaccard_join, quality_rules, secret_scan
from viewlake.llm.shingles import Similarity
from viewlake.llm.tables import configure_for_text, read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines and documents that fail the quality rules."""
    configure_for_text(spark)
    return _update_char_count(quality_rules.filter_by_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    configure_for_text(spark)
    return jaccard_join.drop_near_duplicates(docs, Similarity(words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a verbatim or edited copy of a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except for widely copied example values. No documents are dropped."""
    configure_for_text(spark)
    return _update_char_count(
        secret_scan.redact_secrets(docs, repository="doc_id", owner="source")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and return its `doc_id`, `ids` and `n_tokens`."""
    configure_for_text(spark)
    return bpe.encode_documents(docs).withColumn("n_tokens", size("ids").cast("long"))


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
