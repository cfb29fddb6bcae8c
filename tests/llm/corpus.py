"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "One two",
    "12 345 ...",
    "nul\x00byte and no-break em space",
    "ÉCOLE école 東京タワー 🙂🙂 İstanbul ß",
    "x" * 5000,
    "ab " * 2000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return (
        " ".join(word + "." * (rng.random() < 0.1) for word in words).rstrip(".") + "."
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace `n_replacements` randomly chosen words in `text` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) records.

    Each name in `clashing` is added as a dummy column to test for column name collisions.
    """
    docs = make_df(spark, "doc_id long, text string", records).repartition(3)
    return docs.select("*", *(lit("junk").alias(name) for name in clashing))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in `data_dir` as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow"))
