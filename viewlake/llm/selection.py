"""Bitmap prefiltering for joins on `doc_id`, so that only potential matches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Maximum size of the broadcast bitmap in 64-bit words, regardless of the number of ids.
_BITMAP_WORDS = 1 << 22


def split_by_ids(docs: DataFrame, doc_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `doc_id` may be in `doc_ids` and rows where it definitely isn't.

    The false positive rate grows as the bitmap fills, so the candidates still need an exact join.
    Neither side of that join is bounded in size, so they carry a sort-merge join hint. `doc_ids`
    is read once per output and should be materialized.
    """
    id_hash = xxhash64(col("doc_id").cast("long"))
    word = pmod(id_hash, lit(_BITMAP_WORDS))
    bit = shiftrightunsigned(id_hash, 58).cast("int")
    position_cols = [word.alias("word"), bit.alias("bit")]
    bitmap = (
        doc_ids.select(*position_cols)
        .groupBy("word")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
    )
    rows = docs.select(struct("*").alias("row"), *position_cols)
    joined = rows.join(broadcast(bitmap), "word", "left")
    is_candidate = expr("getbit(bits, bit) <=> 1")
    return joined.filter(is_candidate).select("row.*").hint("merge"), joined.filter(
        ~is_candidate
    ).select("row.*")


def exclude_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Anti-join `docs` with `doc_ids`, which should be materialized. Null ids are kept."""
    candidates, unmatched = split_by_ids(docs, doc_ids)
    return unmatched.unionByName(
        candidates.join(doc_ids.select("doc_id"), "doc_id", "left_anti")
    )
