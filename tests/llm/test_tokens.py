import random
import zlib
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id

from tests.helpers import make_df, sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    load_reference_tokenizer,
    generate_text,
    read_table_rows,
)
from viewlake.llm import bpe, queries, token_store
from viewlake.llm.vocabulary import Vocabulary, broadcast_tokenizer

# Fragments that exercise boundary cases in the pre-tokenization regex.
TEXT_FRAGMENTS = [
    *"aZ1.,!' \n\té東🙂\xa0 \x85\x1c",
    "'s",
    "'ll",
    "the",
    "  ",
    "\r\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_reference_tokenizer()


@pytest.fixture(scope="module")
def encode(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary(tokenizer):
    return Vocabulary(tokenizer.to_str())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_batch_encoding_matches_reference_tokenizer(vocabulary, encode, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )
    assert vocabulary.decode(ids, offsets).to_pylist() == texts


def test_merged_leaves_match_full_encoding_for_random_splits(vocabulary, encode):
    rng = random.Random(0)
    texts = [
        unit * 1501
        for unit in ("a", "ab", "=", " ", "\n", "0", "'s", "'", "🙂", "東京")
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=1500)) for _ in range(40)]
    texts += [
        generate_text(seed, 500).replace(" ", "").replace(".", "") for seed in range(10)
    ]
    for text in texts:
        split_points = [0, *sorted(rng.sample(range(1, len(text)), 9)), len(text)]
        leaves = [
            vocabulary.encode(pa.array([text[a:b]]))[0]
            for a, b in pairwise(split_points)
        ]
        assert bpe.merge_leaf_tokens(vocabulary, leaves).tolist() == encode(text)


def test_edge_cases_round_trip_with_small_leaf_size(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 20_000),
        "🙂" * 501,
        "a<|endoftext|>b" * 99,
    ]
    records = [
        *enumerate(texts),
        *[(None, texts[-1])] * 2,
        (9, texts[9]),
        (9, texts[10]),
    ]
    encoded = bpe.encode_documents(
        make_documents_df(spark, records, ["ids", "leaf"]), leaf_chars=500
    )
    assert rows(encoded) == sort_rows(
        (doc_id, encode(text)) for doc_id, text in records
    )
    assert rows(bpe.decode_documents(encoded)) == sort_rows(
        (doc_id, text or "") for doc_id, text in records
    )
    assert bpe.encode_documents(make_documents_df(spark, [])).isEmpty()


def test_duplicate_long_rows_are_aggregated_into_per_partition_counts(spark, encode):
    text = generate_text(1, 300)
    docs = make_documents_df(spark, [(None, text)] * 100)
    leaves = bpe._split_into_leaves(docs, leaf_chars=500)
    assert sorted(row.copies for row in leaves.filter("leaf = 0").collect()) == sorted(
        row["count"] for row in docs.groupBy(spark_partition_id()).count().collect()
    )
    assert (
        rows(bpe.encode_documents(docs, leaf_chars=500)) == [(None, encode(text))] * 100
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(0)
    records = [
        (doc_id, rng.choices([*range(300), 50_256], k=20)) for doc_id in range(50)
    ]
    records += [(50, None), (51, list(range(50_257)))]
    decoded = bpe.decode_documents(
        make_df(spark, "doc_id long, ids array<int>", records)
    )
    assert rows(decoded) == [
        (doc_id, tokenizer.decode(ids or [], False)) for doc_id, ids in records
    ]


def test_rejects_unsupported_tokenizer(spark, tmp_path, tokenizer):
    path = tmp_path / "prefixed.json"
    path.write_text(
        tokenizer.to_str().replace('space":false', 'space":true'), encoding="utf-8"
    )
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(spark, str(path))


def test_store_preserves_edge_case_rows_in_order(spark, tmp_path, encode):
    records = [
        (None, "first"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    for name, case_records in (("full", records), ("empty", [])):
        store_path = str(tmp_path / name)
        token_store.write_token_store(
            make_documents_df(spark, case_records, ["ids", "file"]),
            store_path,
            end_id=7,
        )
        with_offsets = token_store.with_start_offset(
            token_store.read_token_store(spark, store_path)
        )
        ids = [[*encode(text), 7] for _, text in case_records]
        offsets = accumulate(map(len, ids), initial=0)
        expected = list(zip(offsets, (doc_id for doc_id, _ in case_records), ids))
        assert rows(with_offsets, "start", "doc_id", "ids") == expected


def test_skewed_ids_span_multiple_files_with_correct_offsets(spark, tmp_path):
    records = [(None, generate_text(n, 1 + n % 9)) for n in range(200)] + [
        (5, "again")
    ] * 300
    records += [(n, "other") for n in range(100)]
    store_path = str(tmp_path / "store")
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    token_store.write_token_store(
        make_documents_df(no_coalesce_session, records), store_path, end_id=7
    )
    files = [
        orc.read_table(path) for path in sorted((tmp_path / "store").glob("*.orc"))
    ]
    assert max(map(len, files)) < 200
    written = pa.concat_tables(files).to_pydict()
    offsets = accumulate(written["n_tokens"], initial=0)
    with_offsets = token_store.with_start_offset(
        token_store.read_token_store(spark, store_path)
    )
    assert rows(with_offsets, "start", "ids") == list(zip(offsets, written["ids"]))
    assert written["doc_id"] == [doc_id for doc_id, _ in sort_rows(records)]


def test_store_has_stripes_row_indexes_and_bloom_filters(spark, tmp_path):
    store_path = str(tmp_path / "store")
    docs = spark.range(0, 80_000, 2).selectExpr(
        "id AS doc_id", "sha1(string(id)) AS text"
    )
    layout = token_store.OrcLayout(stripe_bytes=64 << 10, index_stride=1000)
    token_store.write_token_store(docs, store_path, end_id=2, layout=layout)
    path = max((tmp_path / "store").glob("*.orc"), key=lambda file: file.stat().st_size)
    orc_file = orc.ORCFile(path)
    assert orc_file.nstripes > 1 and orc_file.row_index_stride == 1000

    jvm = spark.sparkContext._jvm.org.apache
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    options = jvm.orc.OrcFile.readerOptions(conf)
    reader = jvm.orc.OrcFile.createReader(jvm.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0)).toString()
    assert all(part in footer for part in ("BLOOM_FILTER", "ROW_INDEX", "DIRECT_V2"))

    result = token_store.look_up(spark, store_path, [4000, 4001])
    assert "In(doc_id" in result._jdf.queryExecution().executedPlan().toString()
    assert rows(result, "doc_id") == [(4000,)]


def test_queries_match_reference_tokenizer(spark, data_dir, encode):
    records = sorted(read_table_rows(data_dir, "documents", "doc_id", "text"))
    encodings = [encode(text) for _, text in records]
    assert rows(queries.bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            *(sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), text)),
        )
        for (doc_id, text), ids in zip(records, encodings)
    ]
    packed = [
        b"".join(token.to_bytes(4, "little") for token in [*ids, 2])
        for ids in encodings
    ]
    offsets = accumulate((len(data) // 4 for data in packed), initial=0)
    assert rows(queries.orc_token_store(spark, data_dir)) == [
        (doc_id, start, len(data) // 4, zlib.crc32(data))
        for (doc_id, _), start, data in zip(records, offsets, packed)
    ]
