"""Size-bounded sharding using extendible hashing.

Each shard holds the documents whose hashed id starts with its bit prefix. Sharding begins with a
single bucket with an empty prefix, and a bucket splits on the next bit only if it exceeds the byte
limit. As the corpus grows, shards that still fit therefore keep their names and documents.

The directory maps each slot (a fixed-length hash prefix) to a shard. Oversized slots point to a
deeper level with longer prefixes, so one deep bucket doesn't double the whole directory.

Rows with the same id have the same hash and cannot be separated by splitting. If they exceed the
limit, their bucket becomes a chain of overflow shards, named with the bucket's prefix and a suffix.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from viewlake.session import materialize

MAX_SHARD_BYTES = 16 << 20

_HASH_BITS = 63
_BITS_PER_LEVEL = 8


@dataclass(frozen=True)
class ShardDirectory:
    """A multi-level directory with one `slot` to `shard` lookup table per prefix length.

    `shard` is a struct of `name`, `depth` (in bits), `bytes` and `rows`, or null if the slot is
    resolved at a deeper level.
    """

    levels: dict[int, DataFrame]

    def shards(self) -> DataFrame:
        """Return one row per shard: `shard`, `local_depth`, `shard_bytes` and `shard_rows`."""
        slots = reduce(DataFrame.union, self.levels.values()).filter(
            "shard IS NOT NULL"
        )
        shards = slots.select("shard.*").distinct()
        return shards.toDF("shard", "local_depth", "shard_bytes", "shard_rows")

    def assign(self, docs: DataFrame) -> DataFrame:
        """Set `shard` to each document's shard name. The directory must be built from `docs`."""
        routed = docs.select(struct("*").alias("row"), _hashed_id().alias("hash"))
        for bits, slots in self.levels.items():
            lookup = slots.select("slot", col("shard.name").alias(f"shard_{bits}"))
            routed = routed.withColumn("slot", _slot(bits)).join(lookup, "slot", "left")
        shard = coalesce(*(f"shard_{bits}" for bits in self.levels))
        data_cols = [
            routed.row[name].alias(name)
            for name in docs.columns
            if name.lower() != "shard"
        ]
        return routed.select(*data_cols, shard.alias("shard"))


def build_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> ShardDirectory:
    """Build a directory by splitting buckets until each holds at most `max_bytes` of UTF-8 text.

    Rows with the same `doc_id`, including null, share a bucket and all count towards its size.
    A bucket with a single id can't be split, regardless of size. Null text counts as zero bytes.
    Empty buckets produce no shards. Only ids and sizes are shuffled.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    sizes = docs.select(_hashed_id().alias("hash"), _text_bytes().alias("bytes"))
    pending = materialize(sizes, "sizes")
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    bits = (total_bytes // max_bytes).bit_length() + 2
    levels = {}
    while True:
        depths = range(max(levels, default=-1) + 1, bits + 1)
        levels[bits] = materialize(
            _split_buckets(pending, depths, max_bytes), "directory"
        )
        oversized = levels[bits].filter("shard IS NULL")
        if oversized.isEmpty():
            return ShardDirectory(levels)
        pending = pending.join(oversized, _slot(bits) == oversized.slot, "left_semi")
        bits = min(bits + _BITS_PER_LEVEL, _HASH_BITS)


def write_shards(
    docs: DataFrame, location: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard plus a manifest, and return a DataFrame over the shards.

    Shards are written to `<location>/documents/shard=<name>/` and the manifest to
    `<location>/directory/`; neither path may already exist. All columns are preserved, except that
    an existing `shard` column is replaced. Every shard fits within `max_bytes`, however many rows
    share an id. The exception is a single text over the limit, which gets its own shard.
    """
    directory = build_directory(docs, max_bytes)
    assigned, shards = _with_overflow_shards(
        directory.assign(docs), directory.shards(), max_bytes
    )
    sorted_docs = assigned.repartition("shard").sortWithinPartitions("shard", "doc_id")
    sorted_docs.write.parquet(
        f"{location}/documents", partitionBy="shard", compression="zstd"
    )
    shards.write.parquet(f"{location}/directory")
    return docs.sparkSession.read.schema(assigned.schema).parquet(
        f"{location}/documents"
    )


def read_shard_list(spark: SparkSession, location: str) -> DataFrame:
    """Read the manifest written by `write_shards`. See `ShardDirectory.shards` for its schema."""
    return spark.read.parquet(f"{location}/directory")


def _with_overflow_shards(
    assigned: DataFrame, shards: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split oversized single-id buckets into overflow shards; return the documents and manifest."""
    shards = materialize(shards, "buckets")
    needs_overflow = (col("shard_bytes") > max_bytes) & (col("shard_rows") > 1)
    oversized = shards.filter(needs_overflow)
    if oversized.isEmpty():
        return assigned, shards
    rows = assigned.select(
        struct("*").alias("row"), "shard", _text_bytes().alias("bytes")
    )
    overflow_rows = materialize(
        _build_overflow_chains(rows.join(oversized, "shard"), max_bytes), "overflow"
    )
    reassigned = overflow_rows.select(
        col("row").withField("shard", col("shard")).alias("row")
    )
    unchanged = rows.join(oversized, "shard", "left_anti").select("row")
    overflow_shards = overflow_rows.groupBy("shard", "local_depth").agg(
        F.sum("bytes"), count("*")
    )
    return unchanged.union(reassigned).select("row.*"), shards.filter(
        ~needs_overflow
    ).union(overflow_shards)


def _build_overflow_chains(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Hash each bucket's rows into roughly shard-sized blocks, then split those into shards.

    Rows whose start offsets fall in the same half-shard range share an overflow shard. Rows larger
    than half a shard each get their own. The hash is salted with the source partition id to spread
    identical texts across blocks.
    """
    half_shard = (max_bytes + 1) // 2
    salted_hash = xxhash64("row.text", spark_partition_id())
    block_window = Window.partitionBy("shard", "block", "large").orderBy(
        xxhash64("row.text")
    )
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    shard_name = concat_ws(
        "-", "shard", "block", expr(f"2 * (before DIV {half_shard}) + int(large)")
    )
    return (
        rows.withColumn(
            "block", pmod(salted_hash, ceil(col("shard_bytes") / max_bytes))
        )
        .withColumn("large", col("bytes") > half_shard)
        .withColumn(
            "before",
            zeroifnull(F.sum(least("bytes", lit(half_shard))).over(preceding_rows)),
        )
        .select("row", shard_name.alias("shard"), "local_depth", "bytes")
    )


def _text_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("long")


def _hashed_id() -> Column:
    return shiftrightunsigned(xxhash64(col("doc_id").cast("long")), 64 - _HASH_BITS)


def _slot(bits: int) -> Column:
    return shiftright("hash", _HASH_BITS - bits)


def _split_buckets(sizes: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Map each slot to its shallowest bucket within `depths` that needs no further splitting."""
    bits = depths[-1]
    slot_prefixes = (
        sizes.groupBy(_slot(bits).alias("slot"))
        .agg(
            F.sum("bytes").alias("bytes"),
            count("*").alias("rows"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
        .withColumn("depth", explode(lit(list(depths))))
        .withColumn("prefix", expr(f"shiftright(slot, {bits} - depth)"))
    )
    buckets = slot_prefixes.groupBy("depth", "prefix").agg(
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        ((F.sum("bytes") <= max_bytes) | (F.min("low") == F.max("high"))).alias(
            "settled"
        ),
    )
    shard_name = expr("concat('b', lpad(bin(prefix), depth, '0'))").alias("name")
    shard = min_by(
        struct(shard_name, "depth", "bytes", "rows"), expr("if(settled, depth, NULL)")
    )
    return (
        slot_prefixes.select("slot", "depth", "prefix")
        .join(buckets, ["depth", "prefix"])
        .groupBy("slot")
        .agg(shard.alias("shard"))
    )
