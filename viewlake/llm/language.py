"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, shared
by two texts, and is normalized so that self-similarity is 1. The Nyström approximation evaluates
the kernel only against a set of landmark texts. Kernel ridge regression is then fitted on those
values with a one-vs-rest target per language: 1 for its own texts and 0 for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, row_number, xxhash64

from viewlake.llm.arrays import lengths_to_offsets, from_lists, row_indices, to_lists
from viewlake.llm.texts import (
    code_points,
    select_id_and_text,
    split_batches,
    sanitize_text,
)
from viewlake.session import materialize

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
# Number of hash bits used to index n-gram features (the hashing trick).
_FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATMUL_BATCH_SIZE = 64
_OVERSAMPLING_MARGIN = 32


@dataclass(frozen=True)
class KernelSettings:
    """Training sample size limits, the number of landmarks and the ridge penalty."""

    texts_per_language: int = 1000
    max_texts: int = 50_000
    landmarks: int = 256
    ridge: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with `weights` indexed by n-gram and language.

    The weights are the landmark presence vectors multiplied by the regression coefficients, so a
    single matrix product evaluates a batch's kernel values and their weighted sums.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify each full text, returning `doc_id`, `lang_pred` and `score`.

        `score` is the highest output, clipped to [0, 1]. The result is `und` with score 0 if the
        text is null or has no letters, or if the model is empty. Ties are broken by language name.
        Rows are scored independently without a shuffle, and no other columns are read.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                scores = _project_texts(batch["text"], broadcast_weights.value)
                scores[~batch["has_letter"].to_numpy(zero_copy_only=False)] = -np.inf
                fallback = np.full(len(batch), np.finfo(np.float64).min)
                scores = np.column_stack([scores, fallback])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": labels.take(scores.argmax(axis=1)),
                        "score": scores.max(axis=1).clip(0, 1),
                    }
                )

        texts = select_id_and_text(docs).withColumn("has_letter", _has_letter())
        return texts.mapInArrow(classify, "doc_id long, lang_pred string, score double")


def fit_language_model(
    labelled_docs: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a model on `text` and `lang`, skipping rows with a null language or no letters.

    Texts are sampled by hash within the limits in `settings`. Both the sample and the landmarks are
    selected round-robin across languages. The normal equations are aggregated on the executors;
    only those sums and the landmarks are collected to the driver.
    """
    sample = materialize(
        _sample_training_texts(labelled_docs, settings), "language-sample"
    )
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((1 << _FEATURE_BITS, 0), np.float32))

    landmark_df = sample.orderBy("turn", "lang").limit(settings.landmarks)
    features = landmark_df.mapInArrow(
        _extract_features, "features array<int>"
    ).toArrow()["features"]
    landmarks = from_lists(features.combine_chunks())
    gram, moments = _normal_equations(sample, landmarks, languages)
    basis = _unit_vectors(*landmarks)
    penalty = settings.ridge * (basis.T @ basis)
    coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-10)[0]
    return LanguageModel(languages, basis @ coefficients.astype(np.float32))


def ngram_presence_matrix(texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix of the hashed n-grams (columns) in each lowercased text (rows)."""
    characters, offsets = code_points(pc.utf8_lower(texts))
    presence = np.zeros((len(texts) + 1, 1 << _FEATURE_BITS), bool)
    row_start = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    hashes = np.zeros(len(characters), np.uint32)
    for shift in range(min(_MAX_NGRAM_LENGTH, len(characters))):
        hashes = hashes[: len(characters) - shift]
        hashes ^= hashes >> 15
        hashes += characters[shift:] + 1
        hashes *= _HASH_MULTIPLIER
        presence.ravel()[
            row_start[: len(hashes)] | hashes >> (32 - _FEATURE_BITS)
        ] = True
        # Redirect longer n-grams that would cross a text boundary to a scratch row.
        last = offsets[1:] - shift - 1
        row_start[last[last >= offsets[:-1]]] = len(texts) << _FEATURE_BITS
    return presence[:-1]


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _iter_presence_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
        yield ngram_presence_matrix(texts[start : start + _MATMUL_BATCH_SIZE])


def _project_texts(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram."""
    products = []
    for presence in _iter_presence_blocks(texts):
        norms = np.sqrt([max(np.count_nonzero(row), 1) for row in presence])
        products.append(presence.astype(np.float32) @ matrix / norms[:, None])
    return np.concatenate(products)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        for presence in _iter_presence_blocks(batch["text"]):
            features = np.nonzero(presence)[1].astype(np.int32)
            yield pa.record_batch(
                {
                    "features": to_lists(
                        features, lengths_to_offsets(presence.sum(axis=1))
                    )
                }
            )


def _unit_vectors(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert lists of n-gram indices to a matrix with one L2-normalized column per list."""
    column = row_indices(offsets)
    vectors = np.zeros((1 << _FEATURE_BITS, len(offsets) - 1), np.float32)
    vectors[features, column] = 1 / np.sqrt(np.diff(offsets)[column])
    return vectors


def _sample_training_texts(
    labelled_docs: DataFrame, settings: KernelSettings
) -> DataFrame:
    """Sample training texts with their per-language rank (`turn`). Only the hashes are sorted."""
    texts = (
        labelled_docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
        .filter(col("lang").isNotNull() & _has_letter())
        .withColumn("lot", xxhash64("text"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    text_hashes = texts.select("lang", "lot").distinct()
    lang_counts = (
        text_hashes.groupBy("lang").count().orderBy("lang").limit(settings.max_texts)
    )
    # Prefilter each language to about twice the target sample size to bound the ranking cost.
    is_candidate = (
        pmod("lot", "count") < 2 * settings.texts_per_language + _OVERSAMPLING_MARGIN
    )
    sampled = (
        text_hashes.join(broadcast(lang_counts), "lang")
        .filter(is_candidate)
        .withColumn("turn", rank)
        .filter(col("turn") <= settings.texts_per_language)
        .orderBy("turn", "lang")
        .limit(settings.max_texts)
    )
    return (
        texts.join(broadcast(sampled), ["lang", "lot"])
        .select("lang", "turn", "text")
        .distinct()
    )


def _normal_equations(
    sample: DataFrame, landmarks: tuple[np.ndarray, np.ndarray], languages: list[str]
) -> list[np.ndarray]:
    """Compute K'K and K'Y for the sample-by-landmark kernel matrix K and one-vs-rest targets Y."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    n_landmarks = len(landmarks[1]) - 1

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = _unit_vectors(*broadcast_landmarks.value)
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in split_batches(batches):
            kernel = _project_texts(batch["text"], basis)
            label = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            sums += kernel.T @ np.hstack(
                [kernel, label[:, None] == np.arange(len(languages))]
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})

    by_cell = sample.mapInArrow(accumulate, "cell long, value double").groupBy("cell")
    totals = by_cell.agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
    sums.ravel()[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return np.hsplit(sums, [n_landmarks])
