"""All-pairs Jaccard join that collapses exact duplicates to avoid redundant pairs.

Documents with identical shingle sets form an equivalence class: they match each other and have the
same edges to all other documents. Only the minimum id of each class is joined. These representative
pairs and the class membership table together describe every edge in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, struct, when

from viewlake.llm.arrays import mix64, row_sums
from viewlake.llm.jaccard_join import MAX_REGION_LOAD, find_all_edges
from viewlake.llm.selection import exclude_ids
from viewlake.llm.shingles import Similarity
from viewlake.llm.texts import select_id_and_text
from viewlake.operators.components import with_group_minimum
from viewlake.session import materialize


@dataclass(frozen=True)
class SimilarityJoin:
    """The result of a similarity join, grouped by equivalence class.

    `members` maps each `doc_id` to its `class_id`, the minimum id in its class. `pairs` has one row
    per matching pair of classes, with `class_id` < `other_id` and their `jaccard` similarity.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return each `doc_id` with its `class_id` and `n_links`, its degree in the graph."""
        class_sizes = self.members.groupBy(col("class_id").alias("other_id")).count()
        symmetric_pairs = self.pairs.selectExpr(
            "stack(2, class_id, other_id, other_id, class_id)"
        )
        edges = class_sizes.selectExpr("other_id AS class_id", "other_id").union(
            symmetric_pairs
        )
        degrees = (
            edges.join(class_sizes, "other_id")
            .groupBy("class_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        return self.members.join(degrees, "class_id").select(
            "doc_id", "class_id", "n_links"
        )


def similarity_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    max_load: int = MAX_REGION_LOAD,
) -> SimilarityJoin:
    """Self-join the documents and materialize the equivalence classes and their matching pairs.

    A text that is null or has no words forms a singleton class with no edges. Rows with the same
    `doc_id` are one document with the edges of all their texts, and rows with a null id are
    dropped. Distinct but mutually similar texts produce a quadratic number of pairs;
    `cluster_near_duplicates` is the cheaper way to group them.
    """
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    fingerprints = materialize(_fingerprints(texts, similarity), "set-fingerprints")
    classes = with_group_minimum(fingerprints, "fingerprint", "doc_id")
    members = materialize(
        classes.selectExpr("doc_id", "minimum AS class_id"), "classes"
    )
    representatives = exclude_ids(texts, members.filter("doc_id != class_id"))
    pairs = find_all_edges(representatives, similarity, max_load)
    pairs = materialize(pairs.withColumnRenamed("doc_id", "class_id"), "class-pairs")
    return SimilarityJoin(members, pairs)


def _fingerprints(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute a 128-bit `fingerprint` of each id's shingle sets, adding the id if all are empty."""

    def sum_shingle_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, shingles, offsets in similarity.read(batches):
            sums = [
                row_sums(hashes, offsets).view(np.int64)
                for hashes in (shingles, mix64(shingles))
            ]
            columns = [batch["doc_id"], np.diff(offsets), *sums]
            yield pa.record_batch(columns, names=["doc_id", "size", "low", "high"])

    fingerprint = struct(
        bit_xor("low").alias("low"),
        bit_xor("high").alias("high"),
        when(F.max("size") == 0, col("doc_id")).alias("alone"),
    )
    set_hashes = texts.mapInArrow(
        sum_shingle_hashes, "doc_id long, size long, low long, high long"
    ).distinct()
    return set_hashes.groupBy("doc_id").agg(fingerprint.alias("fingerprint"))
