"""Word shingling and Jaccard similarity thresholds for documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewlake.llm.arrays import from_lists, concat_ranges, run_starts
from viewlake.llm.texts import (
    BATCH_BYTES,
    Words,
    ngram_hashes,
    ngram_starts,
    split_batches,
)


@dataclass(frozen=True)
class Similarity:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for two documents to match.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size
    produces a single shingle. A text with no words produces an empty set, which matches nothing.
    Shingles are compared by their 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return 1 - self.percent / 100

    def links(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the similarity threshold."""
        return 100 * intersection >= self.percent * union

    def most_different(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        pad_lengths = np.where(n_words > 0, np.maximum(self.words - n_words, 0), 0)
        padded_offsets = words.bounds + np.append(0, np.cumsum(pad_lengths))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
        starts, offsets = ngram_starts(padded_offsets, self.words)
        shingles = ngram_hashes(padded_hashes, self.words)[starts]
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_starts(shingles)
        is_first[offsets[:-1][n_words > 0]] = True
        distinct_idx = np.flatnonzero(is_first)
        return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)

    def read(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield `(batch, shingles, offsets)` from the `shingles` column, falling back to `text`."""
        for batch in batches:
            if "shingles" in batch.schema.names:
                shingles, offsets = from_lists(batch["shingles"])
                yield batch, shingles.view(np.uint64), offsets
            else:
                for chunk in split_batches([batch], 2 * BATCH_BYTES):
                    yield chunk, *self.sets_of(chunk["text"])
