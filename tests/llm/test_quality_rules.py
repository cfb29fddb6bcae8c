import re
from collections import Counter

from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from viewlake.llm import queries
from viewlake.llm.quality_rules import assess_quality, filter_by_quality

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text := text or "")
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_positions),
        failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a\n \n \na\na \n<b>",
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 200_000),
    ]
    records = [*enumerate(texts), (None, "a b a b a"), (3, texts[3])]
    report = assess_quality(
        make_documents_df(spark, records, clashing=["kept", "n_words"])
    )
    assert rows(report, "doc_id", *BASE_METRIC_COLUMNS) == sort_rows(
        (doc_id, *expected_base_metrics(text)) for doc_id, text in records
    )
    assert report.filter("base_failed AND kept").isEmpty()
    assert assess_quality(make_documents_df(spark, [])).isEmpty()


def test_removes_failing_lines_and_rejects_documents_with_excessive_loss(spark):
    body = [generate_text(1, 60), "", generate_text(2, 60)]
    bad_lines = [
        "Home | News | Sport | Contact.",
        "A heading",
        "BUY!!! NOW$$$.",
        "All rights reserved.",
    ]
    menu = " | ".join(generate_text(3, 100).split())
    records = [
        (1, "\n".join([bad_lines[0], *body, *bad_lines[1:]])),
        (2, "\n".join([*body, menu])),
    ]
    records.append((3, "\n".join([*body, "Read on.", "Read on."])))
    docs = make_documents_df(spark, records, clashing=["kept", "clean_text"])
    line_count_columns = [
        f"n_{rule}_lines" for rule in ("punctuation", "navigation", "boilerplate")
    ]
    assert rows(
        assess_quality(docs), "doc_id", "base_failed", "kept", *line_count_columns
    ) == [
        (1, False, True, 2, 1, 1),
        (2, False, False, 0, 1, 0),
        (3, False, True, 0, 0, 1),
    ]
    assert rows(filter_by_quality(docs)) == [
        (1, "\n".join(body), "junk", "junk"),
        (3, "\n".join([*body, "Read on."]), "junk", "junk"),
    ]


def test_query_matches_brute_force_and_labels(spark, data_dir):
    report = queries.line_quality(spark, data_dir)
    records = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert rows(report, "doc_id", *BASE_METRIC_COLUMNS) == sorted(
        (doc_id, *expected_base_metrics(text)) for doc_id, text in records
    )
    predictions = dict(rows(report.filter("NOT base_failed"), "doc_id", "kept"))
    labels = read_table_rows(data_dir, "labels", "doc_id", "quality")
    correct = [
        predictions[doc_id] == label
        for doc_id, label in labels
        if doc_id in predictions
    ]
    assert sum(correct) >= 0.99 * len(correct)
