"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import zlib
from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from viewlake.llm import queries
from viewlake.llm.fuzzy_lexicon import NO_ENTRY, FuzzyLexicon
from viewlake.llm.toxicity import ToxicityModel, fit_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=5), st.integers(0, 2), max_size=6
    ),
    st.lists(st.text("abé🙂", max_size=7), min_size=1),
)
def test_lookup_returns_nearest_entry_within_max_edits(max_edits_by_term, words):
    entries = list(max_edits_by_term.items())
    entry_indices, edits = FuzzyLexicon(entries).look_up(pa.array(words))
    for word, *match in zip(words, edits, entry_indices):
        distances = [
            (edit_distance(word, term), i) for i, (term, _) in enumerate(entries)
        ]
        candidates = [
            (distance, i) for distance, i in distances if distance <= entries[i][1]
        ]
        assert tuple(match) == min(candidates, default=(0, NO_ENTRY))


def test_flags_misspelled_abuse_but_not_quoted_abuse(spark):
    texts = [
        "You stupid idiot, go away.",
        "You stup1d idiiot, go away.",
        "The sign read “stupid idiot”, which upset the whole town.",
        "A passer-by called the cyclist an idiot and left.",
        "What a pleasant day.",
    ]
    scored = rows(ToxicityModel().score(make_documents_df(spark, enumerate(texts))))
    assert [score >= 0.7 for _, score, *_ in scored] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert [row[2:] for row in scored] == [
        (2, 0, 0),
        (2, 2, 0),
        (2, 0, 2),
        (1, 0, 0),
        (0, 0, 0),
    ]


def test_fit_learns_new_toxic_terms_and_benign_near_matches(spark):
    suffixes = ["snarfle, snarfle", "snaffle", "snaffle", "snaffle"]
    docs_df = make_documents_df(
        spark, [(i, f"{generate_text(i, 60)} {suffixes[i % 4]}") for i in range(80)]
    )
    labels = [(i, int(i % 4 == 0)) for i in range(80)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    unseen_texts = [
        f"{generate_text(99, 40)} {word} {word} {word}"
        for word in ("SNARFLE", "snarfl", "snaffle")
    ]
    scores = rows(
        model.score(make_documents_df(spark, enumerate(unseen_texts))),
        "doc_id",
        "score",
    )
    assert [score >= 0.7 for _, score in scores] == [True, True, False]


def test_handles_edge_case_rows_and_uninformative_labels(spark):
    records = [*enumerate(EDGE_CASE_TEXTS), (None, 'an open " quote'), (1, "")]
    docs_df = make_documents_df(spark, records, clashing=["score", "toxic", "least"])
    for labels in ([], [(i, i % 2) for i in range(len(EDGE_CASE_TEXTS))]):
        model = fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
        scores = [score for (score,) in rows(model.score(docs_df), "score")]
        assert len(scores) == len(records) and all(0 <= score < 0.7 for score in scores)
    assert model.score(docs_df.limit(0)).isEmpty()
    long_doc_df = make_documents_df(
        spark, [(1, "Lower the pitch. " * 100_000 + "You moron.")]
    )
    assert rows(ToxicityModel().score(long_doc_df), "n_hits") == [(1,)]


def test_held_out_precision_and_recall(spark, large_data_dir):
    labels = dict(read_table_rows(large_data_dir, "labels", "doc_id", "toxic"))
    result_df = queries.lexicon_toxicity(spark, large_data_dir)
    scored = rows(result_df, "doc_id", "held_out", "predicted")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _ in scored
    )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in scored
        if held_out and doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.85 * (true_positives + pairs.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + pairs.count((0, 1)))
