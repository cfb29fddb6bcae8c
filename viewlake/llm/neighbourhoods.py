"""Blocking for the similarity join: partition a corpus without separating any matching pair.

Unrelated documents all have a Jaccard distance of about 1 from any pivot, so pivots cannot
separate them. This module uses the pigeonhole principle instead: if shingles are hashed into more
buckets than two matching sets can have differences, at least one bucket is identical in both.
Documents connected by identical buckets, directly or transitively, form a neighbourhood. This
stage does not enumerate or verify candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from viewlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    row_indices,
    run_offsets,
    to_lists,
)
from viewlake.llm.hash_filter import HashFilter
from viewlake.llm.selection import split_by_ids
from viewlake.llm.shingles import Similarity
from viewlake.operators.components import connected_components
from viewlake.session import materialize

# Extra buckets let a document skip its least selective ones.
_PARTS_PER_DIFFERENCE = 1.2
_MIN_COMMON_COUNT_PER_BATCH = 3
_MAX_COMMON_SHINGLES = 1 << 20
_COMMON_FILTER_LOG_BITS = 24


def partition_candidates(
    docs: DataFrame, similarity: Similarity, seed: int
) -> DataFrame:
    """Return `region`, `doc_id` and `shingles` for documents in non-singleton neighbourhoods.

    `docs` must have `doc_id` and either `text` or `shingles`. `seed` controls how shingles are
    hashed into buckets.
    """
    common_filter = _build_common_shingle_filter(docs, similarity)

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles, offsets in similarity.read(batches):
            row_idx, signatures = compute_signatures(
                shingles, offsets, common_filter.holds(shingles), similarity, seed
            )
            yield _deduplicate_signatures(
                signatures, batch["doc_id"].to_numpy(), row_idx
            )

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles, offsets in similarity.read(batches):
            shingle_sets = to_lists(shingles.view(np.int64), offsets)
            yield batch.select(["region", "doc_id"]).append_column(
                "shingles", shingle_sets
            )

    # The output depends on batch contents, so sort to give a retried task the same batches.
    doc_signatures = docs.sortWithinPartitions("doc_id").mapInArrow(
        emit_signatures, "signature long, doc_id long"
    )
    edges = doc_signatures.select(
        "doc_id", F.min("doc_id").over(Window.partitionBy("signature")).alias("first")
    )
    regions = connected_components(edges, "doc_id", "first").select(
        col("root").alias("region"), explode(array("node", "root")).alias("doc_id")
    )
    candidates = split_by_ids(docs, regions)[0].join(regions.distinct(), "doc_id")
    schema = "region long, doc_id long, shingles array<long>"
    return candidates.mapInArrow(add_shingles, schema)


def _build_common_shingle_filter(docs: DataFrame, similarity: Similarity) -> HashFilter:
    """Build a filter of frequent shingles, such as boilerplate. It affects performance only."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shingles, _ in similarity.read(batches):
            values, counts = np.unique(shingles.view(np.int64), return_counts=True)
            is_frequent = counts >= _MIN_COMMON_COUNT_PER_BATCH
            yield pa.record_batch(
                {"shingle": values[is_frequent], "docs": counts[is_frequent]}
            )

    batch_counts = docs.mapInArrow(count_shingles, "shingle long, docs long")
    counts = materialize(
        batch_counts.groupBy("shingle").agg(F.sum("docs").alias("docs")), "shingles"
    )
    total = counts.agg(F.sum("docs")).first()[0] or 0
    common_shingles = counts.filter(col("docs") > total // _MAX_COMMON_SHINGLES)
    return HashFilter(common_shingles, "shingle", _COMMON_FILTER_LOG_BITS)


def compute_signatures(
    shingles: np.ndarray,
    offsets: np.ndarray,
    is_common: np.ndarray,
    similarity: Similarity,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and bucket signatures such that matching sets share a signature.

    A pair is matched at the bucket count of its smaller set, so each set is bucketed once for every
    count that a smaller match could use. Buckets are ranked by content alone, most selective first.
    This allows prefix filtering: a set that differs from a match in at most n buckets only needs
    to emit its first n + 1 signatures.
    """

    def log2_bucket_count(size: np.ndarray) -> np.ndarray:
        min_buckets = _PARTS_PER_DIFFERENCE * similarity.most_different(size) + 1
        return np.ceil(np.log2(min_buckets)).astype(np.int64)

    sizes = np.diff(offsets)
    min_level = log2_bucket_count(-(-sizes * similarity.percent // 100))
    n_levels = np.where(sizes > 0, log2_bucket_count(sizes) - min_level + 1, 0)
    row_idx = row_indices(lengths_to_offsets(n_levels))
    n_buckets = 1 << concat_ranges(min_level, n_levels)
    bucket_offsets = lengths_to_offsets(n_buckets)
    row_sizes = sizes[row_idx]

    shingle_idx = concat_ranges(offsets[row_idx], row_sizes)
    local_bucket = mix64(shingles + np.uint64(seed)).view(np.int64)[
        shingle_idx
    ] & np.repeat(n_buckets - 1, row_sizes)
    bucket_idx = np.repeat(bucket_offsets[:-1], row_sizes) + local_bucket
    hashes = concat_ranges(n_buckets, n_buckets).view(np.uint64) * GOLDEN_GAMMA
    np.add.at(hashes, bucket_idx, shingles[shingle_idx])
    hashes = mix64(hashes).view(np.int64)

    bucket_sizes = np.bincount(bucket_idx, minlength=len(hashes))
    n_rare = bucket_sizes - np.bincount(
        bucket_idx[is_common[shingle_idx]], minlength=len(hashes)
    )
    weight = np.minimum(n_rare, 15) * 16 + np.minimum(bucket_sizes, 15)
    order = np.argsort(
        (row_indices(bucket_offsets) << 40) - (weight << 32) + (hashes & 0xFFFFFFFF)
    )
    prefix_len = np.minimum(
        similarity.most_different(row_sizes),
        (n_buckets - 1) / _PARTS_PER_DIFFERENCE + 0.5,
    )
    prefix_len = prefix_len.astype(np.int64) + 1
    return (
        np.repeat(row_idx, prefix_len),
        hashes[order[concat_ranges(bucket_offsets[:-1], prefix_len)]],
    )


def _deduplicate_signatures(
    signatures: np.ndarray, doc_ids: np.ndarray, row_idx: np.ndarray
) -> pa.RecordBatch:
    """Emit each signature once per batch, so large groups of duplicates don't create hot keys.

    One representative document emits the signature. To preserve connectivity, every other document
    with that signature shares a pair-specific signature with the representative.
    """
    order = np.argsort(signatures)
    signatures = signatures[order]
    row_idx = row_idx[order]
    group_offsets = run_offsets(signatures)
    representatives = np.minimum.reduceat(row_idx, group_offsets[:-1])
    rep_idx = np.repeat(representatives, np.diff(group_offsets))
    pairs = np.unique((row_idx * len(doc_ids) + rep_idx)[row_idx != rep_idx])
    left = doc_ids[pairs // len(doc_ids)]
    right = doc_ids[pairs % len(doc_ids)]
    pair_signatures = mix64(
        mix64(left.view(np.uint64)) + right.view(np.uint64) * GOLDEN_GAMMA
    ).view(np.int64)
    return pa.record_batch(
        {
            "signature": np.concatenate(
                [signatures[group_offsets[:-1]], pair_signatures, pair_signatures]
            ),
            "doc_id": np.concatenate([doc_ids[representatives], left, right]),
        }
    )
