"""Corpus pipeline that cleans, deduplicates, decontaminates, redacts and tokenizes documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.llm import stages
from viewlake.llm.tables import read_table
from viewlake.session import materialize

STAGES = [
    ("quality_rules", stages.apply_quality_rules),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("secret_scan", stages.redact_secrets),
    ("bpe_encoding", stages.encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
