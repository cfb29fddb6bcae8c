"""Exact substring deduplication using a suffix array partitioned by bucket.

A window is the first `length` bytes of a suffix. Its initial bucket is keyed by its minimizer, the
q-gram with the lowest hash. Identical windows therefore share a bucket, as do runs of adjacent
windows, which are shuffled together as one text fragment.

1. Count fragments per bucket without shuffling their bytes. Singleton buckets need no sorting.
2. Partition the remaining fragments by bucket and sort their suffixes by bucket-pointer refinement.
   Compare adjacent suffixes byte by byte and keep the first occurrence of each window.
3. Join the duplicate windows back to their documents and remove them.

Hashes are only used to partition windows, so the result is exact. A skewed bucket that is too large
for one task (e.g. for a line found in a third of all documents) is split by hashing each full
window. Identical texts, detected by SHA-256, enter the suffix array only once; every window of a
later copy is a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from viewlake.llm import arrays
from viewlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_offsets,
)
from viewlake.llm.hash_filter import HashFilter
from viewlake.llm.suffix_array import equal_to_previous, sort_suffixes
from viewlake.llm.texts import (
    BATCH_BYTES,
    Texts,
    eight_byte_lanes,
    select_id_and_text,
    split_batches,
)
from viewlake.session import materialize

WINDOW_BYTES = 100
MAX_BUCKET_FRAGMENTS = 16_384

# Bucket sizes are estimated by sampling; a bucket at the size limit gets about this many samples.
_SAMPLES_AT_LIMIT = 64
_WINDOWS_PER_STEP = 1 << 16
_BUCKET_BITS = 48

_FRAGMENT_SCHEMA = "bucket long, doc_id long, start int, windows int, bytes binary"
_RESULT_SCHEMA = """doc_id long, n_bytes long, n_removed long,
    spans array<struct<start: long, end: long>>, kept binary"""


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = WINDOW_BYTES,
    max_bucket_size: int = MAX_BUCKET_FRAGMENTS,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings never cross documents, may overlap, and are matched against the original input.
    Returns one row per document with `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`
    (byte offsets, end exclusive) and `kept`, the remaining UTF-8 bytes. A span boundary may fall
    inside a multi-byte character.

    Null text is treated as empty, and text shorter than `length` bytes is unchanged. Rows are
    deduplicated by `doc_id`, keeping the lexicographically greatest text. Rows with a null id
    cannot be ordered and are dropped. Other columns are ignored.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    valid_docs = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    skewed_buckets = _find_skewed_buckets(valid_docs, length, max_bucket_size)
    # All downstream uses of `texts` reuse this shuffle.
    texts = valid_docs.groupBy("doc_id").agg(F.max("text").alias("text"))
    duplicate_docs = _find_duplicate_documents(texts, length)
    unique_docs = texts.join(duplicate_docs, "doc_id", "left_anti")

    def emit_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 * BATCH_BYTES):
            yield from _fragments_to_sort(batch, length, skewed_buckets)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(
            split_batches(batches, column="bytes"), "bucket"
        ):
            yield from _find_duplicate_windows(batch, length)

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _remove_duplicate_spans(batch, length)

    duplicate_runs = (
        unique_docs.join(
            _find_shared_fragments(unique_docs, length, skewed_buckets),
            "doc_id",
            "left",
        )
        .mapInArrow(emit_fragments, _FRAGMENT_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_duplicates, "doc_id long, start int, windows int")
        .unionByName(duplicate_docs.filter("windows > 0"))
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "windows")).alias("repeats"))
    )
    return texts.join(duplicate_runs, "doc_id", "left").mapInArrow(
        remove_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _Fragments:
    """Runs of consecutive windows that share a bucket.

    `position` is the byte offset within the batch and `start` the offset within the document.
    """

    bucket: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    position: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, length: int) -> _Fragments:
        """Split a batch's texts into ordered fragments that cover every window."""
        texts = Texts.of(batch["text"])
        qgram_size = max(8, length // 3)
        is_doc_start = np.zeros(len(texts.data) + 1, bool)
        is_doc_start[texts.bounds] = True
        positions = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.int64)]
        for base in range(0, len(texts.data) - length + 1, _WINDOWS_PER_STEP):
            data = texts.data[base : base + _WINDOWS_PER_STEP + length - 1]
            minimizers = _find_minimizers(data, qgram_size, length)
            starts = np.flatnonzero(
                arrays.run_starts(minimizers) | is_doc_start[base:][: len(minimizers)]
            )
            positions.append(base + starts)
            anchors.append(base + minimizers[starts].astype(np.int64))
        position = np.concatenate(positions)
        anchor = np.concatenate(anchors)
        row = arrays.row_indices_at(texts.bounds, position)
        is_run_start = arrays.run_starts(anchor, row)
        position = position[is_run_start]
        anchor = anchor[is_run_start]
        row = row[is_run_start]
        next_position = np.append(position[1:], len(texts.data))
        n_windows = (
            np.minimum(next_position, texts.bounds[row + 1] - length + 1) - position
        )
        bucket = _compute_bucket_ids(texts.data, anchor, qgram_size)
        doc_id = batch["doc_id"].to_numpy()[row]
        return cls(bucket, doc_id, position - texts.bounds[row], position, n_windows)[
            n_windows > 0
        ]

    def __getitem__(self, index: np.ndarray | slice) -> _Fragments:
        return _Fragments(*(values[index] for values in vars(self).values()))

    def place_hash(self) -> np.ndarray:
        """Hash each fragment's `doc_id` and `start`, independent of its content."""
        return mix64(
            self.doc_id.view(np.uint64) * GOLDEN_GAMMA + self.start.view(np.uint64)
        ).view(np.int64)

    def single_windows(self, data: np.ndarray, length: int) -> _Fragments:
        """Explode into one fragment per window, bucketed by a hash of the full window."""
        position = concat_ranges(self.position, self.windows)
        doc_id = np.repeat(self.doc_id, self.windows)
        start = concat_ranges(self.start, self.windows)
        bucket = _compute_bucket_ids(data, position, length)
        return _Fragments(bucket, doc_id, start, position, np.ones_like(position))

    def content(self, data: np.ndarray, length: int) -> pa.Array:
        """Return the bytes of each fragment."""
        sizes = self.windows + length - 1
        fragment_texts = Texts(
            data[concat_ranges(self.position, sizes)], lengths_to_offsets(sizes)
        )
        return fragment_texts.to_arrow().cast(pa.binary())

    def rows(self, content: pa.Array | None) -> pa.RecordBatch:
        """Build the record batch to shuffle.

        Rows without content are known duplicates, which any task can pass through.
        """
        return pa.record_batch(
            {
                "bucket": self.place_hash() if content is None else self.bucket,
                "doc_id": self.doc_id,
                "start": self.start.astype(np.int32),
                "windows": self.windows.astype(np.int32),
                "bytes": (
                    pa.nulls(len(self.start), pa.binary())
                    if content is None
                    else content
                ),
            }
        )


def _find_minimizers(data: np.ndarray, qgram_size: int, length: int) -> np.ndarray:
    """Return the position of each window's lowest-hash q-gram, taking the leftmost on ties."""
    lanes = np.ascontiguousarray(eight_byte_lanes(data))
    n_qgrams = len(data) - qgram_size + 1
    keys = np.zeros(n_qgrams, "<u8")
    for offset in _lane_offsets(qgram_size):
        keys += lanes[offset : offset + n_qgrams]
        keys *= GOLDEN_GAMMA
    # Pack the position into the low 32 bits of each key, so the minimum also gives the argmin.
    keys.view("<u4")[::2] = np.arange(n_qgrams)
    width, target_width = 1, length - qgram_size + 1
    while width < target_width:
        step = min(width, target_width - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys.astype(np.uint32)


def _lane_offsets(size: int) -> list[int]:
    return [*range(0, size - 8, 8), size - 8]


def _compute_bucket_ids(
    data: np.ndarray, positions: np.ndarray, size: int
) -> np.ndarray:
    lanes = eight_byte_lanes(data)
    hashes = np.zeros(len(positions), np.uint64)
    for offset in _lane_offsets(size):
        hashes = mix64(hashes + lanes[positions + offset])
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _find_duplicate_documents(texts: DataFrame, length: int) -> DataFrame:
    """Return exact duplicates of earlier documents, each as one run covering all its windows."""
    digests = texts.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    digest_groups = texts.groupBy(unhex(sha2("text", 256)).alias("digest")).agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.max(octet_length("text") - length + 1).alias("windows"),
    )
    duplicates = digest_groups.filter("first < last")
    join_condition = digests.digest.eqNullSafe(duplicates.digest) & (
        digests.doc_id > duplicates["first"]
    )
    return digests.join(duplicates, join_condition).select(
        "doc_id", lit(0).alias("start"), "windows"
    )


def _find_skewed_buckets(
    texts: DataFrame, length: int, max_bucket_size: int
) -> HashFilter:
    """Find oversized buckets by sampling. The estimate affects partitioning, not the result."""
    stride = max(max_bucket_size // _SAMPLES_AT_LIMIT, 1)

    def sample_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fragments = _Fragments.of(batch, length)
            yield pa.record_batch(
                {"bucket": fragments.bucket[fragments.place_hash() % stride == 0]}
            )

    sample_counts = (
        texts.mapInArrow(sample_buckets, "bucket long").groupBy("bucket").count()
    )
    skewed_buckets = sample_counts.filter(col("count") * stride > max_bucket_size)
    return HashFilter(materialize(skewed_buckets, "crowded-buckets"), "bucket")


def _find_shared_fragments(
    texts: DataFrame, length: int, skewed_buckets: HashFilter
) -> DataFrame:
    """Return each document's fragment `starts` in non-skewed buckets with multiple fragments."""

    def emit_fragment_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            fragments = _Fragments.of(batch, length)
            fragments = fragments[~skewed_buckets.holds(fragments.bucket)]
            columns = [
                fragments.bucket,
                fragments.doc_id,
                fragments.start.astype(np.int32),
            ]
            yield pa.record_batch(columns, names=["bucket", "doc_id", "start"])

    return (
        texts.mapInArrow(emit_fragment_keys, "bucket long, doc_id long, start int")
        .withColumn("fragments", count("*").over(Window.partitionBy("bucket")))
        .filter("fragments > 1")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"))
    )


def _fragments_to_sort(
    batch: pa.RecordBatch, length: int, skewed_buckets: HashFilter
) -> Iterator[pa.RecordBatch]:
    """Yield candidate fragments, resolving duplicates within the batch before the shuffle."""
    texts = Texts.of(batch["text"])
    fragments = _Fragments.of(batch, length)
    starts, offsets = arrays.from_lists(batch["starts"])
    is_shared = np.isin(
        fragments.position, starts + texts.bounds[arrays.row_indices(offsets)]
    )

    def emit_rows(candidates: _Fragments, rebucket: bool) -> Iterator[pa.RecordBatch]:
        for rows in arrays.chunk_rows(
            lengths_to_offsets(candidates.windows + length), 4 * BATCH_BYTES
        ):
            chunk = candidates[rows]
            content = chunk.content(texts.data, length)
            content_ids = content.dictionary_encode().indices.to_numpy()
            is_duplicate = _has_earlier_occurrence(
                content_ids, chunk.doc_id, chunk.start
            )
            yield chunk[is_duplicate].rows(None)
            if rebucket:
                yield from emit_rows(
                    chunk[~is_duplicate].single_windows(texts.data, length),
                    rebucket=False,
                )
            else:
                yield chunk[~is_duplicate].rows(content.filter(~is_duplicate))

    yield from emit_rows(fragments[is_shared], rebucket=False)
    yield from emit_rows(
        fragments[skewed_buckets.holds(fragments.bucket)], rebucket=True
    )


def _has_earlier_occurrence(
    group_id: np.ndarray, doc_id: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Flag all but the earliest (`doc_id`, `start`) in each group. Groups are numbered from 0."""
    sentinel = np.iinfo(np.int64).max
    first_doc, first_start = np.full((2, len(group_id)), sentinel)
    np.minimum.at(first_doc, group_id, doc_id)
    start = np.where(doc_id == first_doc[group_id], start.astype(np.int64), sentinel)
    np.minimum.at(first_start, group_id, start)
    return start > first_start[group_id]


def _find_duplicate_windows(
    batch: pa.RecordBatch, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows. The batch must contain complete buckets."""
    run_columns = ["doc_id", "start", "windows"]
    yield batch.select(run_columns).filter(batch["bytes"].is_null())
    batch = batch.drop_null()

    # Identical fragments need to be sorted only once, and singleton buckets can be skipped.
    content_ids = batch["bytes"].dictionary_encode().indices.to_numpy()
    is_duplicate = _has_earlier_occurrence(
        content_ids, batch["doc_id"].to_numpy(), batch["start"].to_numpy()
    )
    yield batch.select(run_columns).filter(is_duplicate)
    batch = batch.filter(~is_duplicate)
    bucket_sizes = np.diff(run_offsets(batch["bucket"].to_numpy()))
    batch = batch.filter(np.repeat(bucket_sizes > 1, bucket_sizes))

    texts = Texts.of(batch["bytes"])
    doc_id = batch["doc_id"].to_numpy()
    shift = batch["start"].to_numpy() - texts.bounds[:-1]
    fragment_at = arrays.row_indices(texts.bounds)
    suffixes = sort_suffixes(texts.data, length)
    windows = suffixes[suffixes + length <= texts.bounds[fragment_at[suffixes] + 1]]
    fragment = fragment_at[windows]
    group_id = np.cumsum(~equal_to_previous(texts.data, windows, length)) - 1
    duplicates = np.sort(
        windows[
            _has_earlier_occurrence(
                group_id, doc_id[fragment], windows + shift[fragment]
            )
        ]
    )

    offsets = run_offsets(duplicates - np.arange(len(duplicates)))
    positions = duplicates[offsets[:-1]]
    starts = positions + shift[fragment_at[positions]]
    columns = [
        doc_id[fragment_at[positions]],
        starts.astype(np.int32),
        np.diff(offsets).astype(np.int32),
    ]
    yield pa.record_batch(columns, names=run_columns)


def _remove_duplicate_spans(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Merge each document's duplicate windows into spans and remove them from its text."""
    texts = Texts.of(batch["text"])
    duplicate_runs = batch["repeats"].flatten()
    row = arrays.row_indices(
        lengths_to_offsets(batch["repeats"].value_lengths().fill_null(0).to_numpy())
    )
    starts = texts.bounds[row] + duplicate_runs.field("start").to_numpy()
    ends = np.sort(starts + duplicate_runs.field("windows").to_numpy() + length - 1)
    starts.sort()
    is_span_start = arrays.run_starts(row)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    row = row[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    span_offsets = np.searchsorted(row, np.arange(len(texts.bounds)))
    n_bytes = np.diff(texts.bounds)
    n_removed = arrays.row_sums(ends - starts, span_offsets)
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    deduplicated = Texts(texts.data[keep_mask], lengths_to_offsets(n_bytes - n_removed))
    span_fields = [starts - texts.bounds[row], ends - texts.bounds[row]]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": arrays.to_lists(spans, span_offsets),
            "kept": deduplicated.to_arrow().cast(pa.binary()),
        }
    )
