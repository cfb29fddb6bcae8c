import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_table_rows,
)
from viewlake.llm import queries
from viewlake.llm.decontamination import (
    score_contamination,
    decontaminate,
    find_leaks,
    smith_waterman,
)

ITEM_SCHEMA = "item_id long, text string"


def best_alignment_score(a, b):
    scores = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            diagonal = scores[i][j] + (2 if x == y else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))


@settings(deadline=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_smith_waterman_matches_reference_score(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


def test_detects_only_exact_and_fuzzy_matches(spark):
    item = generate_text(1, 40)
    long_item = generate_text(2, 300)
    filler = "É🙂 " + generate_text(3, 20_000)
    words = item.split()
    texts = [
        f"{filler} {item} {generate_text(4, 50)}",
        f"“{item.upper().replace(' ', ', ')}”",
        f"{generate_text(5, 30)} {replace_random_words(item, 0, 8)}",
        " ".join(words[:10] + ["so", "to", "speak"] + words[10:25] + words[29:]),
        " ".join(long_item.split()[100:113]),
        f"{generate_text(6, 30)} {' '.join(words[:6])} {generate_text(7, 30)}",
        " ".join(reversed(words)),
        *EDGE_CASE_TEXTS,
    ]
    records = [*enumerate(texts), (None, item), (1, texts[1])]
    docs = make_documents_df(
        spark, records, clashing=["item_id", "offset", "item", "score"]
    )
    items = make_df(
        spark,
        ITEM_SCHEMA,
        [(7, item), (7, item), (8, long_item), (9, None), (10, "one")],
    )
    leaks = rows(find_leaks(docs, items))
    assert [leak[:2] for leak in leaks] == [(0, 7), (1, 7), (2, 7), (3, 7), (4, 8)]
    assert [leak[3] == 1 for leak in leaks] == [True, True, False, False, False]
    assert texts[0][slice(*leaks[0][4:])] == item.rstrip(".")
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(records) - 6


def test_detects_item_with_high_document_frequency(spark):
    item = generate_text(1, 20)
    docs = make_documents_df(
        spark, [(n, f"{item} {generate_text(n + 2, 3)}") for n in range(300)]
    )
    flagged = score_contamination(
        docs, make_df(spark, ITEM_SCHEMA, [(1, item)])
    ).filter("contaminated")
    assert flagged.count() == 300


def test_handles_empty_inputs(spark):
    docs = make_documents_df(spark, [(1, "a b c")])
    items = make_df(spark, ITEM_SCHEMA, [(1, "a b c")])
    assert rows(
        score_contamination(docs, items.limit(0)), "contaminated", "n_items"
    ) == [(False, 0)]
    assert score_contamination(docs.limit(0), items).isEmpty()


def test_query_flags_only_contaminated_documents(spark, data_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [
        normalize(text) for (text,) in read_table_rows(data_dir, "benchmark", "text")
    ]
    records = [
        (doc_id, normalize(text))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in records
    )
    assert (
        rows(queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
