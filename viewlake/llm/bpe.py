"""Divide-and-conquer BPE encoding, and decoding.

A long text is repeatedly halved, regardless of token boundaries, into short leaves that are
encoded in separate tasks. The halves are then merged bottom-up by re-encoding a window around
their boundary. The window doubles in size until both of its ends match the existing token IDs.

This check makes the result exact. A token sequence is the encoding of its text if and only if
every adjacent pair is the encoding of its own text, and the pre-tokenization pattern looks only a
few characters ahead or behind. Every adjacent pair in the merged sequence is therefore valid, as
it comes from either an encoded half or the re-encoded window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    col,
    collect_list,
    count,
    format_string,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from viewlake.llm.arrays import lengths_to_offsets, from_lists, chunk_rows, to_lists
from viewlake.llm.texts import BATCH_BYTES, select_id_and_text, split_batches
from viewlake.llm.vocabulary import Vocabulary, broadcast_tokenizer

LEAF_CHARS = 16_384

# Enough tokens to span more characters than the pre-tokenization pattern reads around a position.
_MIN_MATCHING_TOKENS = 32


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    leaf_chars: int = LEAF_CHARS,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each document in full and return `doc_id` and `ids`, adding no special tokens.

    `with_decoded` adds a `decoded` column with the round-tripped text in the same pass. Null or
    empty text produces no tokens. Duplicate rows and null document IDs are preserved; other
    columns are ignored. Only texts longer than `leaf_chars` characters are shuffled.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )

    def build_batch(
        vocabulary: Vocabulary, doc_ids: pa.Array, ids, offsets
    ) -> pa.RecordBatch:
        decoded = {"decoded": vocabulary.decode(ids, offsets)} if with_decoded else {}
        return pa.record_batch(
            {"doc_id": doc_ids, "ids": to_lists(ids, offsets), **decoded}
        )

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.shared_by(tokenizer)
        for batch in split_batches(batches):
            yield build_batch(
                vocabulary, batch["doc_id"], *vocabulary.encode(batch["text"])
            )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.shared_by(tokenizer)
        for batch in split_batches(batches):
            ids = to_lists(*vocabulary.encode(batch["text"]))
            yield batch.drop_columns("text").append_column("ids", ids)

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.shared_by(tokenizer)
        for batch in batches:
            for row, tree in enumerate(batch["leaves"]):
                leaves = [leaf.values.to_numpy() for leaf in tree.values.field("ids")]
                ids = merge_leaf_tokens(vocabulary, leaves)
                doc_id = batch["doc_id"].slice(row, 1)
                copies = batch["copies"][row].as_py()
                yield from repeat(
                    build_batch(
                        vocabulary, doc_id, ids, lengths_to_offsets([len(ids)])
                    ),
                    copies,
                )

    texts = select_id_and_text(docs)
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    trees = (
        _split_into_leaves(texts.filter(is_long), leaf_chars)
        .mapInArrow(
            encode_leaves,
            "doc_id long, tree long, leaf int, copies long, ids array<int>",
        )
        .repartition("doc_id", "tree")
        .groupBy("doc_id", "tree", "copies")
        .agg(sort_array(collect_list(struct("leaf", "ids"))).alias("leaves"))
    )
    encoded_short_texts = texts.filter(~is_long).mapInArrow(encode_short_texts, schema)
    return encoded_short_texts.unionByName(trees.mapInArrow(merge_leaves, schema))


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and return `doc_id` and `text`.

    A null array decodes to empty text, null elements are skipped, and invalid UTF-8 sequences
    become U+FFFD. An out-of-vocabulary ID raises an error.
    """
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.shared_by(tokenizer)
        for batch in batches:
            for row_slice in chunk_rows(from_lists(batch["ids"])[1], BATCH_BYTES):
                text = vocabulary.decode(*from_lists(batch["ids"][row_slice]))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": text}
                )

    df = encoded.select(col("doc_id").cast("long"), array_compact("ids").alias("ids"))
    return df.mapInArrow(decode, "doc_id long, text string")


def merge_leaf_tokens(
    vocabulary: Vocabulary, leaves: Sequence[np.ndarray]
) -> np.ndarray:
    """Merge the token IDs of consecutive leaves into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_leaf_tokens(vocabulary, leaves[:middle])
    right = merge_leaf_tokens(vocabulary, leaves[middle:])
    margin = _MIN_MATCHING_TOKENS
    window_radius = 2 * margin
    while True:
        start = max(len(left) - window_radius, 0)
        stop = min(window_radius, len(right))
        while not vocabulary.begins_character[left[start]]:
            start -= 1
        while stop < len(right) and not vocabulary.begins_character[right[stop]]:
            stop += 1
        old_ids = np.concatenate([left[start:], right[:stop]])
        new_ids = vocabulary.encode_again(old_ids)
        left_matches = start == 0 or np.array_equal(new_ids[:margin], old_ids[:margin])
        right_matches = stop == len(right) or np.array_equal(
            new_ids[-margin:], old_ids[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], new_ids, right[stop:]])
        window_radius *= 2


def _split_into_leaves(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Split each text by repeated halving into numbered leaves of at most `leaf_chars` characters.

    Duplicate rows within an input partition collapse into one `tree` with a `copies` count. A tree
    therefore never holds more than one text, and duplicates stay as distributed as in the input.
    """
    num_leaves = F.pow(lit(2), ceil(log2(length("text") / leaf_chars)))
    leaf_pattern = format_string("(?s).{1,%d}", ceil(length("text") / num_leaves))
    leaves = texts.withColumn("tree", xxhash64("text", spark_partition_id())).select(
        "doc_id",
        "tree",
        posexplode(regexp_extract_all("text", leaf_pattern, 0)).alias("leaf", "text"),
    )
    return leaves.groupBy(*leaves.columns).agg(count("*").alias("copies"))
