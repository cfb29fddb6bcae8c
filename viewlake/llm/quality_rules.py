"""Line-level quality filtering: drop failing lines and reject documents that lose too much text.

Lines are split on line feeds and words on ASCII whitespace. Each document is processed
independently, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewlake.llm.arrays import (
    lengths_to_offsets,
    row_counts,
    row_indices,
    row_sums,
    to_lists,
)
from viewlake.llm.texts import (
    Words,
    select_id_and_text,
    ngram_hashes,
    ngram_starts,
    split_batches,
    sanitize_text,
)

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = "#*$%&|<>"
# Sentence-ending punctuation, excluding dots inside URLs, email addresses and numbers.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[:;,]\s*$|[。！？।؟]"""
# Separators between menu items or breadcrumbs.
_MENU_SEPARATOR = r"\||\s[>›•·]\s"
# Link and button labels that make up an entire line.
_LINK_LABEL = (
    r"(?i)^\W*(home|menu|search|share|print|next|previous|next page|previous page|back to top"
    r"|read more|click here|skip to (main )?content|log ?(in|out)|sign (in|up)|contact us)\W*$"
)
# Phrases found in legal notices, consent banners and placeholder text.
_BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|(licensed|released) under|copyright (©|\(c\)|\d{4})|privacy policy"
    r"|terms of (use|service)|cookie policy|uses? cookies|enable javascript|lorem ipsum"
    r"|subscribe to our newsletter"
)

_REPORT_SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, kept boolean, n_punctuation_lines long,
    n_navigation_lines long, n_boilerplate_lines long, removed_chars long, clean_text string"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A document needs at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated word trigrams. Cleaning may remove up to `max_loss_percent` of its word characters.
    A line with more than `max_notice_words` words is treated as prose, even if it contains a
    boilerplate phrase such as "privacy policy".
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 40
    max_notice_words: int = 20


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and cleaned text for every document.

    Metrics on the original text: `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (non-blank duplicates of an earlier line), `n_repeat_words` (words in trigrams
    that occur more than once) and `base_failed` (too short or too repetitive).

    Cleaning results: the number of lines failing each rule, `removed_chars`, `clean_text` and the
    final `kept` flag. A line fails the punctuation rule if it has no sentence-ending punctuation or
    too many symbols, the navigation rule if it is a menu or link label, and the boilerplate rule if
    it is a standard notice or duplicates an earlier line. Blank lines are preserved.

    Null or empty text has no words and is rejected. Rows are evaluated independently, so duplicate
    rows and null ids pass through. Other columns are ignored.
    """

    def assess_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_build_quality_report(batch["text"], rules),
                }
            )

    return select_id_and_text(docs).mapInArrow(assess_batches, _REPORT_SCHEMA)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return rows that pass `assess_quality`, with `text` cleaned and other columns unchanged."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            report = _build_quality_report(batch["text"], rules)
            text_idx = batch.schema.get_field_index("text")
            yield batch.set_column(text_idx, "text", report["clean_text"]).filter(
                report["kept"]
            )

    sanitized = docs.withColumn("text", sanitize_text())
    return sanitized.mapInArrow(filter_batches, sanitized.schema)


def _build_quality_report(texts: pa.Array, rules: QualityRules) -> dict:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    line_offsets = lengths_to_offsets(doc_lines.value_lengths().to_numpy())
    words = Words.between_spaces(lines)
    n_spaces = np.diff(words.texts.bounds) - row_sums(words.lengths, words.bounds)
    line_chars = pc.utf8_length(lines).to_numpy() - n_spaces
    n_symbols = _count_bytes(words, SYMBOLS)
    is_duplicate = _flag_duplicate_lines(lines, line_offsets) & (line_chars > 0)
    failures = _line_failures(lines, words, n_symbols, is_duplicate, rules)
    is_removed = np.logical_or.reduce(list(failures.values()))

    n_words = np.diff(words.bounds[line_offsets])
    n_repeat_words = _count_repeat_words(words.hashes(), words.bounds[line_offsets])
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    word_chars = row_sums(line_chars, line_offsets)
    removed_chars = row_sums(line_chars * is_removed, line_offsets)
    clean_lines = to_lists(
        lines.filter(~is_removed),
        lengths_to_offsets(row_counts(~is_removed, line_offsets)),
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": row_sums(n_symbols, line_offsets),
        "n_dup_lines": row_counts(is_duplicate, line_offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * removed_chars <= rules.max_loss_percent * word_chars),
        **{
            f"n_{rule}_lines": row_counts(failed, line_offsets)
            for rule, failed in failures.items()
        },
        "removed_chars": removed_chars,
        "clean_text": pc.binary_join(clean_lines, "\n"),
    }


def _line_failures(
    lines: pa.Array,
    words: Words,
    n_symbols: np.ndarray,
    is_duplicate: np.ndarray,
    rules: QualityRules,
) -> dict[str, np.ndarray]:
    """Return a boolean mask of failing lines for each rule."""

    def contains(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    n_words = np.diff(words.bounds)
    noise_chars = n_symbols + _count_bytes(words, "!")
    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    return {
        "punctuation": ((n_words > 0) & ~contains(_SENTENCE_END))
        | ((noise_chars > 3) & (noise_chars > n_words)),
        "navigation": ((n_separators >= 2) & (4 * n_separators >= n_words))
        | contains(_LINK_LABEL),
        "boilerplate": is_duplicate
        | ((n_words <= rules.max_notice_words) & contains(_BOILERPLATE_NOTICE)),
    }


def _count_bytes(words: Words, characters: str) -> np.ndarray:
    is_match = np.zeros(len(words.texts.data), bool)
    for byte in characters.encode("ascii"):
        is_match |= words.texts.data == byte
    return row_counts(is_match, words.texts.bounds)


def _flag_duplicate_lines(lines: pa.Array, line_offsets: np.ndarray) -> np.ndarray:
    keys = (
        row_indices(line_offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeat_words(
    word_hashes: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    starts, offsets = ngram_starts(word_offsets, 3)
    keys = ngram_hashes(word_hashes, 3)[starts] + row_indices(offsets).view(np.uint64)
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicate_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    is_covered = np.zeros(len(word_hashes), bool)
    is_covered[duplicate_starts[:, None] + np.arange(3)] = True
    return row_counts(is_covered, word_offsets)
