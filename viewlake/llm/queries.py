"""Queries that run each operator with production settings on a data directory's full tables."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from viewlake.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language,
    quality_rules,
    secret_scan,
    sharding,
    suffix_dedup,
    token_store,
    toxicity,
)
from viewlake.llm.arrays import from_lists
from viewlake.llm.shingles import Similarity
from viewlake.llm.tables import read_table
from viewlake.session import materialize, work_folder

END_ID = 2
TOXICITY_THRESHOLD = 0.7


def orc_token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids to ORC, read them back and return each document's offset and checksum."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = from_lists(batch["ids"])
            crcs = [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets)
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(crcs, pa.int64())
            )

    location = work_folder(spark, "token-store")
    token_store.write_token_store(
        read_table(spark, sf_dir, "documents"), location, END_ID
    )
    checksums = token_store.read_token_store(spark, location).mapInArrow(
        compute_checksums,
        "doc_id long, text_hash long, n_tokens long, file string, ids_crc32 long",
    )
    with_offsets = token_store.with_start_offset(
        materialize(checksums, "token-checksums")
    )
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return jaccard_join.cluster_near_duplicates(docs, Similarity(words=3, percent=90))


def secret_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document, using `source` as the owner and `doc_id` as the repository."""

    def filter_secrets(field: str, value: object) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    docs = read_table(spark, sf_dir, "documents")
    return secret_scan.scan_documents(docs, repository="doc_id", owner="source").select(
        "doc_id",
        size(filter_secrets("kind", "assign")).cast("long").alias("n_assign"),
        size(filter_secrets("kind", "access")).cast("long").alias("n_access"),
        size(filter_secrets("kind", "hex")).cast("long").alias("n_hex"),
        sha2(format_spans(filter_secrets("base", True)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_secrets("verdict", "live")).cast("long").alias("n_live"),
        size(filter_secrets("verdict", "example")).cast("long").alias("n_example"),
    )


def kernel_language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = language.fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def extendible_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as shards, read them back and return each document's shard."""
    location = work_folder(spark, "shards")
    sharded_docs = sharding.write_shards(
        read_table(spark, sf_dir, "documents"), location
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return (
        sharded_docs.select("doc_id", n_bytes.alias("n_bytes"), "shard")
        .join(sharding.read_shard_list(spark, location), "shard")
        .select(
            "doc_id", "n_bytes", "shard", "local_depth", "shard_bytes", "shard_rows"
        )
    )


def lexicon_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, folds=3)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
        "n_misspelled",
        "n_quoted",
    )


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts and `kept` flag."""
    return quality_rules.assess_quality(read_table(spark, sf_dir, "documents")).drop(
        "clean_text"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    encoded = bpe.encode_documents(
        read_table(spark, sf_dir, "documents"), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report its closest match."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.score_contamination(docs, items)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return per-document stats and a result digest."""
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
