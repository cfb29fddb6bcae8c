"""Detect benchmark contamination in training documents using rare seeds and local alignment.

A seed is a word n-gram from a benchmark item that is unlikely to occur by chance, based on
corpus-wide unigram frequencies. The frequency of the n-gram itself is ignored, so an item that
leaked into many documents keeps its seeds. Seeds are the join key between passages and items. Each
candidate passage is scored with Smith-Waterman, allowing substitutions, insertions and deletions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    min_by,
    struct,
    substr,
)

from viewlake.llm.arrays import concat_ranges, row_indices_at, row_indices
from viewlake.llm.hash_filter import HashFilter
from viewlake.llm.selection import split_by_ids, exclude_ids
from viewlake.llm.texts import (
    Words,
    select_id_and_text,
    ngram_hashes,
    ngram_starts,
    split_batches,
    sanitize_text,
)
from viewlake.session import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

# Words are counted in a fixed number of hash buckets; collisions can only underestimate rarity.
_NUM_WORD_BUCKETS = 1 << 15


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed selection and leak detection.

    An n-gram of `seed_words` words is a seed if its total surprisal is at least `seed_bits`, or if
    it is in its item's rarest quartile. A passage matches if it scores at least `min_similarity`
    times the exact-match score, or as much as `sure_words` consecutive matching words. It must also
    reach the score of `least_words` matching words; shorter items require an exact match.
    """

    seed_words: int = 3
    seed_bits: float = 30.0
    min_similarity: float = 0.5
    sure_words: int = 13
    least_words: int = 7


class Alignment(NamedTuple):
    """The best local alignment's score and its word span in the passage (end exclusive)."""

    score: int
    start: int
    end: int


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Find the best match of each item (`item_id`, `text`) in each document that contains it.

    Returns `doc_id`, `item_id`, `score`, `similarity` and the match's `start` and `end` in code
    points. Matching ignores case and punctuation. Null or empty texts and items shorter than a
    seed never match. Rows with the same id are treated as one; other columns are ignored. Ties
    are broken by earliest position.
    """
    texts = select_id_and_text(docs)
    items = items.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    seeds = materialize(
        _select_rare_seeds(items, _compute_word_surprisal(texts), rules), "seeds"
    )
    items = items.select("item_id", col("text").alias("item"))

    # Bucket seed hits by the implied item start offset; each bucket yields one candidate passage.
    bucket = floor((col("offset") - col("item_offset")) / col("item_chars"))
    passages = (
        _find_seed_hits(texts, HashFilter(seeds, "seed"), rules)
        .join(seeds, "seed")
        .select("doc_id", "item_id", ((bucket - 1) * col("item_chars")).alias("offset"))
        .withColumn("offset", greatest("offset", lit(0)))
        .distinct()
        .join(items, "item_id")
    )
    passages = materialize(passages, "passages")
    candidate_docs, _ = split_by_ids(texts, passages)
    pairs = candidate_docs.join(passages, "doc_id").withColumn(
        "text", substr("text", col("offset") + 1, 4 * F.length("item"))
    )
    aligned = pairs.mapInArrow(
        _align_pairs,
        "doc_id long, item_id long, item_words long, score long, start long, end long",
    )
    max_score = MATCH * col("item_words")
    threshold = least(rules.min_similarity * max_score, lit(MATCH * rules.sure_words))
    min_score = greatest(
        threshold, least(max_score, lit(MATCH * rules.least_words)), lit(MATCH)
    )
    leak = struct(
        "score", (col("score") / max_score).alias("similarity"), "start", "end"
    )
    return (
        aligned.filter(col("score") >= min_score)
        .groupBy("doc_id", "item_id")
        .agg(min_by(leak, struct(-col("score"), "start", "end")).alias("copy"))
        .select("doc_id", "item_id", "copy.*")
    )


def score_contamination(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `contaminated`, `n_items` and the most similar `find_leaks` match per row of `docs`.

    Clean documents have a score and similarity of 0, and a null `item_id`, `start` and `end`.
    """
    leak = struct("item_id", "score", "similarity", "start", "end")
    top_leak = min_by(leak, struct(-col("similarity"), "item_id")).alias("leak")
    leaks = find_leaks(docs, items, rules)
    leaks_by_doc = leaks.groupBy("doc_id").agg(count("*").alias("n_items"), top_leak)
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id", col("leak").isNotNull().alias("contaminated"), "n_items", "leak.*"
        )
        .fillna(0, ["n_items", "score", "similarity"])
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows whose id is flagged by `find_leaks`, keeping all columns and rows with null ids."""
    contaminated_ids = materialize(
        find_leaks(docs, items, rules).select("doc_id"), "leaks"
    )
    return exclude_ids(docs, contaminated_ids)


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Locally align two sequences of word hashes, using memory linear in the passage length."""
    score, item_end, end = _find_best_alignment_end(item, passage)
    _, _, length = _find_best_alignment_end(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the best score and the first item and passage end positions that reach it."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # With a linear gap penalty, one cumulative maximum covers all horizontal gaps.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[end := row.argmax()] > best[0]:
            best = (int(row[end]), item_end, int(end))
    return best


def _word_buckets(words: Words) -> np.ndarray:
    return words.hashes().view(np.int64) & (_NUM_WORD_BUCKETS - 1)


def _compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Compute the surprisal of each hash bucket, in bits, from corpus-wide word counts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_WORD_BUCKETS, np.int64)
        for batch in split_batches(batches):
            buckets = _word_buckets(Words.normalized(batch["text"]))
            counts += np.bincount(buckets, minlength=_NUM_WORD_BUCKETS)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    by_bucket = texts.mapInArrow(count_words, "cell long, words long").groupBy("cell")
    totals = by_bucket.agg(F.sum("words").alias("words")).toArrow()
    counts = np.ones(_NUM_WORD_BUCKETS)
    counts[totals["cell"].to_numpy()] += totals["words"].to_numpy()
    return np.log2(counts.sum() / counts)


def _select_rare_seeds(
    items: DataFrame, surprisal: np.ndarray, rules: LeakRules
) -> DataFrame:
    def select_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.normalized(batch["text"])
            starts, offsets = ngram_starts(words.bounds, rules.seed_words)
            word_indices = starts[:, None] + np.arange(rules.seed_words)
            bits = surprisal[_word_buckets(words)[word_indices]].sum(axis=1)
            row = row_indices(offsets)
            is_rare = bits >= rules.seed_bits
            rarest_quartile = concat_ranges(offsets[:-1], (np.diff(offsets) + 3) // 4)
            is_rare[np.lexsort((-bits, row))[rarest_quartile]] = True
            starts, row = starts[is_rare], row[is_rare]
            yield pa.record_batch(
                {
                    "seed": ngram_hashes(words.hashes(), rules.seed_words)[starts].view(
                        np.int64
                    ),
                    "item_id": batch["item_id"].take(row),
                    "item_offset": words.texts.code_points_before(
                        words.starts[starts], row
                    ),
                    "item_chars": words.texts.code_points_before(
                        words.texts.bounds[row + 1], row
                    ),
                }
            )

    return items.mapInArrow(
        select_seeds, "seed long, item_id long, item_offset long, item_chars long"
    )


def _find_seed_hits(
    texts: DataFrame, seed_filter: HashFilter, rules: LeakRules
) -> DataFrame:
    """Return n-grams that may be seeds, filtering out the rest before the shuffle."""

    def scan_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.normalized(batch["text"])
            hashes = ngram_hashes(words.hashes(), rules.seed_words)
            starts = np.flatnonzero(seed_filter.holds(hashes))
            row = row_indices_at(words.bounds, starts)
            in_bounds = starts + rules.seed_words <= words.bounds[row + 1]
            starts, row = starts[in_bounds], row[in_bounds]
            yield pa.record_batch(
                {
                    "seed": hashes[starts].view(np.int64),
                    "doc_id": batch["doc_id"].take(row),
                    "offset": words.texts.code_points_before(words.starts[starts], row),
                }
            )

    return texts.mapInArrow(scan_ngrams, "seed long, doc_id long, offset long")


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        items, passages = Words.normalized(batch["item"]), Words.normalized(
            batch["text"]
        )
        sequences = (
            np.split(words.hashes(), words.bounds[1:-1]) for words in (items, passages)
        )
        score, start, end = np.array(list(map(smith_waterman, *sequences))).T
        row = np.flatnonzero(score)
        first = passages.bounds[row] + start[row]
        last = passages.bounds[row] + end[row] - 1
        spans = np.stack(
            [passages.starts[first], passages.starts[last] + passages.lengths[last]]
        )
        start, end = batch["offset"].to_numpy()[
            row
        ] + passages.texts.code_points_before(spans, row)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "item_id": batch["item_id"].take(row),
                "item_words": np.diff(items.bounds)[row],
                "score": score[row],
                "start": start,
                "end": end,
            }
        )
