"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

A hit is down-weighted inside quotation marks or near a reported-speech cue, and up-weighted near a
direct-address cue. Logistic regression maps a text's features to its score. Training on labels adds
terms in any language, separates harmless near matches from misspellings, and fits the coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    log,
    struct,
    xxhash64,
    zeroifnull,
)

from viewlake.llm.arrays import row_indices_at, row_indices
from viewlake.llm.fuzzy_lexicon import FuzzyLexicon
from viewlake.llm.shingles import Similarity
from viewlake.llm.texts import Texts, Words, select_id_and_text, split_batches
from viewlake.session import materialize

# Common English insults that seed the lexicon before training.
SEED_TERMS = "asshole bastard bitch cretin dumbass idiot imbecile loser moron scum stupid".split()
# Harmless English words that are one edit away from a seed term.
SEED_HARMLESS = (
    """batch birch botch butch closer ditch hitch idiom itch laser loner looser lose
    loses lover lower pitch poser witch""".split()
)
# Words that report or mention speech, and words that address a person, in English, German, French
# and Spanish.
REPORTING_CUES = """said says wrote called quoted word term insult slur
    sagte schrieb nannte wort dit écrit mot dijo llamó palabra""".split()
ADDRESS_CUES = "you your yourself dich dein bist toi vous eres usted".split()
QUOTATION_MARKS = '"“”„«»'

_CONTEXT_WORDS = 4
_MAX_QUOTATION_BYTES = 400
_QUOTED, _REPORTED, _ADDRESSED = 0.15, 0.4, 2.0
# Fuzzy matching on shorter terms gives too many false positives.
_MIN_FUZZY_CHARS = 5
_MAX_TERM_BYTES = 60
# A text gives a word a full vote if the word occurs at least once per this many words.
_WORDS_PER_VOTE = 300
# Intercept and coefficients for the weighted hit count and hit density, before training.
_PRIOR_COEFFICIENTS = (-4.0, 3.0, 3.0)


class Term(NamedTuple):
    """A lowercase word with toxicity weights from 0 to 1 for exact and misspelled matches."""

    word: str
    weight: float
    misspelled_weight: float


_SEED_LEXICON = (
    *(Term(word, 0.9, 0.7) for word in SEED_TERMS),
    *(Term(word, 0.0, 0.0) for word in SEED_HARMLESS),
)


@dataclass(frozen=True)
class TrainingSettings:
    """Sample and lexicon size limits, and the minimum log-likelihood ratio for a new term."""

    max_texts: int = 40_000
    max_terms: int = 1000
    min_support: float = 6.0


class ToxicityModel:
    """A lexicon and logistic regression coefficients. By default it detects only `SEED_TERMS`."""

    def __init__(
        self,
        terms: Sequence[Term] = _SEED_LEXICON,
        coefs: Sequence[float] = _PRIOR_COEFFICIENTS,
    ) -> None:
        self.terms = list(terms)
        self.curve = np.array(coefs)
        entries = [
            *self.terms,
            *(Term(cue, 0, 0) for cue in REPORTING_CUES + ADDRESS_CUES),
        ]
        self._lexicon = FuzzyLexicon(
            [(term.word, _max_edit_distance(term)) for term in entries]
        )
        # The last row is a sentinel for out-of-vocabulary words.
        words, exact_weights, misspelled_weights = zip(*entries, Term("", 0, 0))
        self._weights = np.column_stack([exact_weights, misspelled_weights]).astype(
            float
        )
        self._reports = np.isin(words, REPORTING_CUES)
        self._addresses = np.isin(words, ADDRESS_CUES)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1, `n_hits`, `n_misspelled` and `n_quoted` per row.

        A null or empty text scores the same as a text with no hits. Rows are scored independently,
        without a shuffle. Only `doc_id` and `text` are read.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                features, counts = self.evidence(batch["text"])
                score = _logistic(features @ self.curve)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": score, **counts}
                )

        schema = (
            "doc_id long, score double, n_hits long, n_misspelled long, n_quoted long"
        )
        return select_id_and_text(docs).mapInArrow(score_batches, schema)

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the feature vector and hit counts for each text."""
        words = Words.normalized(texts)
        word_ids, unique_idx = _factorize(words.hashes())
        entry_idx, edits = (
            values[word_ids]
            for values in self._lexicon.look_up(words.strings(unique_idx))
        )
        hits = np.flatnonzero(self._weights[entry_idx, edits])
        row = row_indices_at(words.bounds, hits)

        def is_near_cue(is_cue: np.ndarray) -> np.ndarray:
            cue_positions = np.flatnonzero(is_cue[entry_idx])
            start = np.maximum(hits - _CONTEXT_WORDS, words.bounds[row])
            end = np.minimum(hits + _CONTEXT_WORDS + 1, words.bounds[row + 1])
            return np.searchsorted(cue_positions, end) > np.searchsorted(
                cue_positions, start
            )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(row, values, minlength=len(texts))

        is_quoted = _in_quotation(words.texts, words.starts[hits])
        conditions = [
            is_quoted,
            is_near_cue(self._reports),
            is_near_cue(self._addresses),
        ]
        context_weights = np.select(conditions, [_QUOTED, _REPORTED, _ADDRESSED], 1)
        weighted_hits = sum_per_text(
            self._weights[entry_idx[hits], edits[hits]] * context_weights
        )
        density = 100 * weighted_hits / (np.diff(words.bounds) + 20)
        flags = {
            "n_hits": hits >= 0,
            "n_misspelled": edits[hits] > 0,
            "n_quoted": is_quoted,
        }
        return (
            np.column_stack(
                [np.ones(len(texts)), np.log1p(weighted_hits), np.log1p(density)]
            ),
            {name: sum_per_text(flag).astype(np.int64) for name, flag in flags.items()},
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on the texts of at most `settings.max_texts` rows of `labels` (`doc_id`, `toxic`).

    Null labels and texts without words are skipped. A text with conflicting labels counts as toxic,
    and duplicates and near-duplicates are approximately deduplicated. Returns the seed model unless
    both toxic and clean examples remain.
    """
    sample = materialize(
        _sample_labelled_texts(docs, labels, settings.max_texts), "toxicity-sample"
    )
    votes = materialize(_word_votes(sample), "toxicity-votes")
    toxic_votes, clean_votes = votes.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_votes or not clean_votes:
        return ToxicityModel()
    base_rate = toxic_votes / (toxic_votes + clean_votes)
    terms = _select_toxic_terms(votes, base_rate, settings)
    model = ToxicityModel(_with_fuzzy_matches(terms, votes, base_rate, settings))

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            columns = [
                *model.evidence(batch["text"])[0].T,
                batch["toxic"].cast(pa.float64()),
            ]
            yield pa.record_batch(columns, names=["one", "amount", "density", "toxic"])

    schema = "one double, amount double, density double, toxic double"
    examples = np.column_stack(
        sample.mapInArrow(extract_features, schema).toArrow().columns
    )
    model.curve = _fit_logistic_regression(examples[:, :-1], examples[:, -1])
    return model


def _max_edit_distance(term: Term) -> int:
    return int(term.misspelled_weight > 0 and len(term.word) >= _MIN_FUZZY_CHARS)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `keys`, returning the codes and the index of one occurrence per code."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.zeros(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(keys))
    return codes, unique_idx


def _in_quotation(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Flag positions between an opening and a closing quotation mark on the same line."""
    quotes = []
    for quote in map(str.encode, QUOTATION_MARKS):
        matches = np.flatnonzero(texts.data == quote[0])
        for offset, byte in enumerate(quote):
            matches = matches[texts.data[matches + offset] == byte]
        quotes.append(matches)
    quotes = np.sort(np.concatenate([*quotes, [len(texts.data)]]))
    line_offsets = np.union1d(np.flatnonzero(texts.data == ord("\n")), texts.bounds)
    line_idx = row_indices_at(line_offsets, positions)
    closing_idx = np.searchsorted(quotes, positions)
    has_open_quote = (
        closing_idx - np.searchsorted(quotes, line_offsets[line_idx])
    ) % 2 == 1
    within_limit = quotes[closing_idx] - quotes[closing_idx - 1] <= _MAX_QUOTATION_BYTES
    return (
        has_open_quote
        & within_limit
        & (quotes[closing_idx] < line_offsets[line_idx + 1])
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Sample labelled texts by `doc_id` hash, then deduplicate on the MinHash of their shingles."""

    def add_min_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles, offsets in Similarity(words=3).read(batches):
            has_shingles = np.diff(offsets) > 0
            min_hash = shingles[offsets[:-1][has_shingles]].view(np.int64)
            yield batch.filter(has_shingles).append_column("least", pa.array(min_hash))

    sampled_labels = (
        labels.filter(col("toxic").isNotNull())
        .select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_texts)
    )
    return (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("toxic", "text")
        .mapInArrow(add_min_hash, "toxic boolean, text string, least long")
        .groupBy("least")
        .agg(F.max(struct("toxic", "text")).alias("example"))
        .select("example.*")
    )


def _word_votes(sample: DataFrame) -> DataFrame:
    """Sum each `word`'s frequency-weighted votes from the `toxic` and `clean` texts containing it."""

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.normalized(batch["text"])
            word_ids, unique_idx = _factorize(words.hashes())
            row_word_keys, term_counts = np.unique(
                row_indices(words.bounds) * len(unique_idx) + word_ids,
                return_counts=True,
            )
            row, word_ids = np.divmod(row_word_keys, max(len(unique_idx), 1))
            votes = np.minimum(
                _WORDS_PER_VOTE * term_counts / np.diff(words.bounds)[row], 1
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row]
            totals = {
                label: np.bincount(word_ids, votes * mask, len(unique_idx)).astype(
                    float
                )
                for label, mask in (("toxic", is_toxic), ("clean", ~is_toxic))
            }
            batch_votes = pa.record_batch({"word": words.strings(unique_idx), **totals})
            yield batch_votes.filter(words.lengths[unique_idx] <= _MAX_TERM_BYTES)

    votes = sample.mapInArrow(
        count_votes, "word string, toxic double, clean double"
    ).groupBy("word")
    return votes.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _compute_term_weight(
    toxic_votes: float, clean_votes: float, base_rate: float, prior: float
) -> float:
    """Return the above-chance share of toxic votes, smoothed towards `prior` by one pseudo-count."""
    excess = toxic_votes - clean_votes * base_rate / (1 - base_rate)
    return max((excess + prior) / (toxic_votes + clean_votes + 1), 0.0)


def _select_toxic_terms(
    votes: DataFrame, base_rate: float, settings: TrainingSettings
) -> list[Term]:
    """Return the seed terms plus words whose toxic vote rate significantly exceeds the base rate."""
    toxic_rate = col("toxic") / (col("toxic") + col("clean"))
    llr = col("toxic") * log(toxic_rate / base_rate) + zeroifnull(
        col("clean") * log((1 - toxic_rate) / (1 - base_rate))
    )
    candidates = votes.filter(
        (toxic_rate >= (1 + base_rate) / 2) & (llr >= settings.min_support)
    )
    top_terms = candidates.orderBy(llr.desc(), "word").limit(settings.max_terms)
    priors = {term.word: term.weight for term in _SEED_LEXICON}
    weights = priors | {
        word: _compute_term_weight(toxic, clean, base_rate, priors.get(word, 0.0))
        for word, toxic, clean in top_terms.union(
            votes.filter(votes.word.isin(SEED_TERMS))
        ).collect()
    }
    return [Term(word, weight, weight) for word, weight in sorted(weights.items())]


def _with_fuzzy_matches(
    terms: list[Term], votes: DataFrame, base_rate: float, settings: TrainingSettings
) -> list[Term]:
    """Estimate each term's misspelled weight and add harmless fuzzy matches with zero weight."""
    lexicon = FuzzyLexicon([(term.word, _max_edit_distance(term)) for term in terms])

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry_idx, edits = lexicon.look_up(batch["word"])
            yield batch.append_column("term", pa.array(entry_idx)).filter(edits > 0)

    matches = votes.mapInArrow(
        match_terms, "word string, toxic double, clean double, term long"
    )
    is_harmless = col("clean") > 1 + col("toxic")
    harmless = (
        matches.filter(is_harmless)
        .orderBy(desc("clean"), "word")
        .limit(settings.max_terms)
    )
    misspelled = matches.filter(~is_harmless).groupBy("term").sum("toxic", "clean")
    votes_by_term = {idx: (toxic, clean) for idx, toxic, clean in misspelled.collect()}
    weighted_terms = [
        Term(
            word,
            weight,
            _compute_term_weight(
                *votes_by_term.get(idx, (0, 0)), base_rate, 0.75 * weight
            ),
        )
        for idx, (word, weight, _) in enumerate(terms)
    ]
    return weighted_terms + [Term(row.word, 0, 0) for row in harmless.collect()]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, reg_param: float = 0.05
) -> np.ndarray:
    """Fit logistic regression by Newton's method, L2-regularized towards the prior coefficients."""

    def loss(coefs: np.ndarray) -> float:
        margins = np.where(labels > 0, -1, 1) * (features @ coefs)
        return (
            np.logaddexp(0, margins).sum()
            + reg_param * ((coefs - _PRIOR_COEFFICIENTS) ** 2).sum() / 2
        )

    coefs = np.array(_PRIOR_COEFFICIENTS)
    while True:
        probs = _logistic(features @ coefs)
        gradient = features.T @ (probs - labels) + reg_param * (
            coefs - _PRIOR_COEFFICIENTS
        )
        hessian = features.T * (probs * (1 - probs)) @ features + reg_param * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-6:
            return coefs
