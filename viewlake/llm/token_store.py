"""ORC storage for token ids, sorted by ascending document id.

ORC stores the ids and their counts with integer run-length encoding. Spark reads the stripes of a
file in separate tasks. Files are range-partitioned and sorted, so a pushed-down filter on `doc_id`
skips files and stripes using their statistics, and row groups using the row index and Bloom filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from viewlake.llm.arrays import to_lists
from viewlake.llm.texts import BATCH_BYTES, select_id_and_text, split_batches
from viewlake.llm.vocabulary import Vocabulary, broadcast_tokenizer

STORE_SCHEMA = "doc_id long, text_hash long, n_tokens long, ids array<int>"

_ORDER = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size, row index stride and Bloom filter false positive rate."""

    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    bloom_error_rate: float = 0.01

    def options(self) -> dict[str, str]:
        """Return the layout as options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            # This format version enables the more compact RLE v2 encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "256",
            "orc.row.batch.size": "256",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_stride),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_error_rate),
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text in full, append `end_id`, and write to `path`, which must not exist.

    A null or empty text is stored as just `end_id`. Null ids sort first. Rows with duplicate ids
    are all stored, ordered by text hash, and may span several files. Other columns are ignored.
    An empty input produces an empty store.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 * BATCH_BYTES):
            ids, offsets = Vocabulary.shared_by(tokenizer).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = [
                *batch.select(_ORDER).columns,
                np.diff(offsets),
                to_lists(ids, offsets),
            ]
            yield pa.record_batch(columns, names=[*_ORDER, "n_tokens", "ids"])

    # Sort before tokenizing, because sampling for range boundaries evaluates the input twice.
    # The source partition id acts as a salt, so duplicate rows can be split across ranges.
    tie_breakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    sorted_docs = (
        select_id_and_text(docs).withColumns(tie_breakers).orderBy(*_ORDER, "origin")
    )
    sorted_docs.mapInArrow(encode, STORE_SCHEMA).write.options(**layout.options()).orc(
        path
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `text_hash`, `n_tokens`, `ids` and `file` for each stored document."""
    store_df = spark.read.schema(STORE_SCHEMA).orc(path)
    return store_df.withColumn("file", col("_metadata.file_name"))


def look_up(spark: SparkSession, path: str, doc_ids: Iterable[int]) -> DataFrame:
    """Return the rows for `doc_ids`, scanning only the row groups that may contain them."""
    return read_token_store(spark, path).filter(col("doc_id").isin(*doc_ids))


def with_start_offset(store_df: DataFrame) -> DataFrame:
    """Add `start`, the token count of all preceding documents. The input must be a complete store.

    Running sums are partitioned by `file`; only the per-file totals go through a global window.
    """
    preceding = (Window.unboundedPreceding, -1)
    sort_key = struct(*_ORDER)
    file_window = Window.orderBy("range", "file").rowsBetween(*preceding)
    row_window = Window.partitionBy("file").orderBy(*_ORDER).rowsBetween(*preceding)
    file_offsets = (
        store_df.groupBy("file")
        .agg(
            array(F.min(sort_key), F.max(sort_key)).alias("range"),
            F.sum("n_tokens").alias("total"),
        )
        .select("file", zeroifnull(F.sum("total").over(file_window)).alias("start"))
    )
    offset_in_file = zeroifnull(F.sum("n_tokens").over(row_window))
    return store_df.join(file_offsets, "file").withColumn(
        "start", col("start") + offset_in_file
    )
