from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, xxhash64, zeroifnull

from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_udf,
    read_table_rows,
)
from viewlake.llm import queries
from viewlake.llm.sharding import (
    MAX_SHARD_BYTES,
    build_directory,
    read_shard_list,
    write_shards,
)


def reference_shard_names(entries, max_bytes, prefix=""):
    """Return the expected (doc_id, shard name) for each (doc_id, size, hash bits) entry."""
    if (
        sum(size for _, size, _ in entries) <= max_bytes
        or len({e[2] for e in entries}) == 1
    ):
        return [(doc_id, f"b{prefix}") for doc_id, _, _ in entries]
    buckets = ((bit, [e for e in entries if e[2][len(prefix)] == bit]) for bit in "01")
    return [
        row
        for bit, bucket in buckets
        for row in reference_shard_names(bucket, max_bytes, prefix + bit)
    ]


def test_splits_only_oversized_buckets(spark):
    records = [(n, "é" * (n % 40)) for n in range(20, 600)] + list(
        enumerate(EDGE_CASE_TEXTS)
    )
    records += [(None, "x" * 700)] * 2 + [(5, "again")]
    docs = make_documents_df(spark, records, clashing=["hash", "slot", "row", "shard"])
    hashed = docs.select("doc_id", octet_length("text"), xxhash64("doc_id")).collect()
    entries = [
        (doc_id, size or 0, f"{id_hash % 2**64:064b}")
        for doc_id, size, id_hash in hashed
    ]
    directory = build_directory(docs, max_bytes=1000)
    assigned = directory.assign(docs)
    assert len(directory.levels) > 1 and assigned.columns == docs.columns
    assert rows(assigned, "doc_id", "shard") == sort_rows(
        reference_shard_names(entries, 1000)
    )
    assert not uses_python_udf(assigned)


def test_write_shards_preserves_rows_and_respects_size_limit(spark, tmp_path):
    records = [(n, None if n % 9 == 0 else "x" * n) for n in range(100)]
    written = write_shards(
        make_documents_df(spark, records), str(tmp_path), max_bytes=800
    )
    assert rows(written, "doc_id", "text") == records
    manifest = read_shard_list(spark, str(tmp_path))
    sizes = rows(written.groupBy("shard").agg(F.sum(octet_length("text"))))
    assert (
        sizes == rows(manifest, "shard", "shard_bytes")
        and max(dict(sizes).values()) <= 800
    )
    assert len(list((tmp_path / "documents").rglob("*.parquet"))) == len(sizes)
    assert write_shards(make_documents_df(spark, []), str(tmp_path / "empty")).isEmpty()


def test_skewed_ids_overflow_into_shards_within_size_limit(spark, tmp_path):
    records = [(n, "x" * n) for n in range(60)] + [
        (None, "y" * n) for n in range(0, 1000, 37)
    ]
    records += [(7, "z" * 90)] * 100 + [(7, None), (8, "w" * 401), (8, "w" * 401)]
    docs = make_documents_df(
        spark, records, clashing=["row", "bytes", "block", "shard_bytes"]
    )
    written = write_shards(docs, str(tmp_path), max_bytes=801)
    assert rows(written, *docs.columns) == rows(docs)
    total_bytes = F.sum(zeroifnull(octet_length("text")))
    shard_stats = rows(written.groupBy("shard").agg(total_bytes, count("*")))
    manifest = read_shard_list(spark, str(tmp_path))
    assert shard_stats == rows(manifest, "shard", "shard_bytes", "shard_rows")
    assert all(n_bytes <= 801 or n_rows == 1 for _, n_bytes, n_rows in shard_stats)


def test_query_assigns_every_document_to_a_shard(spark, small_data_dir):
    assigned = queries.extendible_shards(spark, small_data_dir)
    assert rows(assigned, "doc_id") == sorted(
        read_table_rows(small_data_dir, "documents", "doc_id")
    )
    assert assigned.filter(col("shard_bytes") > MAX_SHARD_BYTES).isEmpty()
