"""An approximate membership filter backed by a size-capped bitmap that is safe to broadcast."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright

# Allocate about a thousand bits per hash, clamping the bitmap size to between 8 KB and 32 MB.
_LEAST_LOG_BITS = 16
_MOST_LOG_BITS = 28
_LOG_BITS_PER_HASH = 10


class HashFilter:
    """A single-hash Bloom filter: no false negatives, but more false positives as it fills."""

    def __init__(
        self, df: DataFrame, column: str, max_log_bits: int = _MOST_LOG_BITS
    ) -> None:
        """Scan a column of 64-bit hashes twice: once to size the bitmap, once to populate it."""
        target_log_bits = df.count().bit_length() + _LOG_BITS_PER_HASH
        self._mask = (1 << min(max(target_log_bits, _LEAST_LOG_BITS), max_log_bits)) - 1
        nonzero_words = (
            df.select(col(column).bitwiseAND(self._mask).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros((self._mask + 1) // 64, "<i8")
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._bitmap = df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        bits = hashes.view(np.int64) & self._mask
        return (self._bitmap.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).view(
            bool
        )
