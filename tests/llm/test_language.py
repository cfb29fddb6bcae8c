import zlib

import pyarrow as pa

from tests.helpers import make_df, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_table_rows
from viewlake.llm import queries
from viewlake.llm.language import (
    KernelSettings,
    fit_language_model,
    ngram_presence_matrix,
)

LABELLED_SCHEMA = "text string, lang string"


def test_presence_vector_dot_product_counts_shared_ngrams():
    texts = ["banana", "", "a", "Bandana", "née", "an"]
    ngrams = [
        {text.lower()[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in texts
    ]
    vectors = ngram_presence_matrix(pa.array(texts)).astype(int)
    assert (vectors @ vectors.T).tolist() == [
        [len(a & b) for a in ngrams] for b in ngrams
    ]


def test_predict_handles_edge_cases_and_uses_full_text(spark):
    english = "the cat sat on the mat with the other cats"
    russian = "кошка сидела на ковре"
    examples = [
        (english, "en"),
        (english, "en"),
        (russian, "ru"),
        ("42", "xx"),
        ("hola", None),
    ]
    model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [*examples, (None, "yy")])
    )
    assert model.languages == ["en", "ru"]
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "the mat"),
        (20, "." * 100_000 + russian),
    ] * 2
    predictions = rows(
        model.predict(
            make_documents_df(spark, records, ["lang", "score", "has_letter"])
        )
    )
    languages = {doc_id: language for doc_id, language, _ in predictions}
    assert len(predictions) == len(records) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    assert [doc_id for doc_id, language in languages.items() if language == "und"] == [
        0,
        1,
        2,
        3,
        6,
    ]
    assert (languages[None], languages[20]) == ("en", "ru")
    assert model.predict(make_documents_df(spark, [])).isEmpty()


def test_small_training_sample_includes_every_language(spark):
    examples = [(f"text number {n}", "en") for n in range(500)] + [("кошка", "ru")]
    settings = KernelSettings(texts_per_language=20, max_texts=10, landmarks=4)
    assert fit_language_model(
        make_df(spark, LABELLED_SCHEMA, examples), settings
    ).languages == ["en", "ru"]


def test_predicts_undetermined_with_empty_training_set(spark):
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert rows(model.predict(make_documents_df(spark, [(1, "text")]))) == [
        (1, "und", 0.0)
    ]


def test_held_out_accuracy(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    predictions = rows(queries.kernel_language_id(spark, data_dir))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in predictions] == expected_split
    correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _ in predictions
        if held_out
    ]
    assert sum(correct) >= 0.98 * len(correct)
