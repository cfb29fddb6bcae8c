"""End-to-end tests of the corpus pipeline on synthetic documents. The secret token is fake."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    load_reference_tokenizer,
    generate_text,
)
from viewlake.llm.tables import SCHEMAS, read_table
from viewlake.session import materialize

ITEM = generate_text(0, 30)
ORIGINAL = generate_text(1, 300)
TEXTS = {
    1: ORIGINAL,
    2: f"Home | News | Sport\n{ORIGINAL}",
    3: replace_random_words(ORIGINAL, 0, 4),
    4: f"{generate_text(2, 80)} {ITEM}",
    5: f'{generate_text(3, 80)} token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" ends it.',
    6: "### ".join(generate_text(4, 80).split()),
    None: generate_text(5, 80),
    **dict(enumerate(EDGE_CASE_TEXTS, 10)),
}


@pytest.fixture
def folder_of(tmp_path):
    def write_input_tables(texts):
        tables = {"documents": list(texts.items()), "benchmark": [(1, ITEM)]}
        for name, records in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], records), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_input_tables


def test_each_stage_produces_expected_output(spark, folder_of):
    input_dir = folder_of(TEXTS)
    docs, doc_ids_by_stage = read_table(spark, input_dir, "documents"), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, input_dir), name)
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 4, 5],
        [None, 1, 4, 5],
        *[[None, 1, 5]] * 3,
    ]
    texts = load_reference_tokenizer().decode_batch(
        [ids for _, ids in rows(docs, "doc_id", "ids")]
    )
    assert texts == [
        TEXTS[None],
        ORIGINAL,
        f'{generate_text(3, 80)} token = "<SECRET>" ends it.',
    ]


def test_handles_empty_corpus(spark, folder_of):
    result = corpus_pipeline.run(spark, folder_of({}))
    assert result.columns == ["doc_id", "ids", "n_tokens"] and result.isEmpty()
