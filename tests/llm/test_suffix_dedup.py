import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from viewlake.llm import queries
from viewlake.llm.suffix_array import sort_suffixes
from viewlake.llm.suffix_dedup import remove_duplicate_substrings


def brute_force(records, min_length):
    seen, result = set(), []
    for doc_id, text in sorted(records, key=lambda record: record[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                [(r[0], r[-1] + 1) for r in runs],
                deduped,
            )
        )
    return result


@settings(deadline=None)
@given(
    st.text("ab\0", max_size=40),
    st.integers(1, 12),
    st.text("abc"),
    st.integers(8, 120),
)
def test_sorts_suffixes_up_to_given_depth(pattern, n_repeats, tail, depth):
    data = (pattern * n_repeats + tail + pattern).encode()
    order = sort_suffixes(np.frombuffer(data, np.uint8), depth).tolist()
    assert sorted(order) == list(range(len(data)))
    prefixes = [
        data[start : start + depth] for start in order if start + depth <= len(data)
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    "length, max_bucket", [(100, 16_384), (100, 4), (8, 50), (30, 16_384)]
)
def test_deduplication_matches_brute_force(spark, length, max_bucket):
    rng = random.Random(1)
    passage = generate_text(0, 60)
    line = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(n, 30)} {passage} {generate_text(n + 50, 5)}"
            for n in range(2, 12)
        ),
        *(
            f"{generate_text(n % 7, 8)}\n{line}\n{generate_text(n % 5, 8)}"
            for n in range(40)
        ),
        *(replace_random_words(passage, n, 2) for n in range(10)),
        *(passage[:size] for size in (99, 100, 101)),
        *("".join(rng.choices(["ab" * 9, "é" * 20, "a"], k=60)) for _ in range(10)),
        generate_text(70, 30_000) + generate_text(70, 20_000),
    ]
    rng.shuffle(texts)
    records = [(7 * i - 100, text) for i, text in enumerate(texts)]
    docs = make_documents_df(
        spark, records, clashing=["bucket", "start", "starts", "repeats", "kept"]
    )
    assert rows(remove_duplicate_substrings(docs, length, max_bucket)) == brute_force(
        records, length
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(3, 60)[:160]
    records = [(1, text[:80]), (2, text[80:]), (3, text)]
    assert (
        rows(
            remove_duplicate_substrings(make_documents_df(spark, records).coalesce(1)),
            "n_removed",
        )
        == [(0,)] * 3
    )


def test_drops_duplicate_rows_and_null_ids(spark):
    text = generate_text(3, 60)
    docs = make_documents_df(spark, [(1, text), (1, text), (None, text), (2, text)])
    assert rows(remove_duplicate_substrings(docs), "doc_id", "n_removed") == [
        (1, 0),
        (2, len(text)),
    ]
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_data_dir):
    expected = brute_force(
        read_table_rows(small_data_dir, "documents", "doc_id", "text"), 100
    )
    assert rows(queries.repeated_passages(spark, small_data_dir)) == [
        (*counts, len(spans), hashlib.sha256(deduped).hexdigest())
        for *counts, spans, deduped in expected
    ]
