"""Utilities for reading text as bytes, words and hashed n-grams, in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from viewlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    row_sums,
    chunk_rows,
)

# Intermediate arrays use roughly 40 times as much memory as the batch itself.
BATCH_BYTES = 1 << 20

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text`, the two columns that the operators read."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_bytes` of `column`. An oversized value gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in chunk_rows(lengths_to_offsets(sizes), max_bytes):
            yield batch[rows]


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in one contiguous `data` buffer, with their offsets in `bounds`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy view as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def code_points_before(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert UTF-8 byte positions to code point offsets from the start of their rows."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.bounds[rows]
        n_skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - n_skipped


@dataclass(frozen=True)
class Words:
    """Tokenized texts: the byte range of each word, with per-text word offsets in `bounds`."""

    texts: Texts
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, column: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        texts = Texts.of(column)
        return cls._runs(
            texts, (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
        )

    @classmethod
    def normalized(cls, column: pa.Array) -> Words:
        """Split into lowercase words, dropping ASCII, Latin-1 and U+2000 to U+207F punctuation."""
        texts = Texts.of(pc.utf8_lower(column))
        is_word_byte = _WORD_BYTE[texts.data]
        latin = np.flatnonzero(texts.data == 0xC2)
        punct = np.flatnonzero(texts.data == 0xE2)
        punct = punct[texts.data[punct + 1] <= 0x81]
        is_word_byte[
            np.concatenate([latin, latin + 1, punct, punct + 1, punct + 2])
        ] = False
        return cls._runs(texts, is_word_byte)

    @classmethod
    def _runs(cls, texts: Texts, is_word_byte: np.ndarray) -> Words:
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(texts, starts, lengths, np.searchsorted(starts, texts.bounds))

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as an Arrow string array."""
        lengths = self.lengths[indices]
        data = self.texts.data[concat_ranges(self.starts[indices], lengths)]
        return Texts(data, lengths_to_offsets(lengths)).to_arrow().cast(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all its bytes, eight at a time."""
        lanes = eight_byte_lanes(self.texts.data)
        hashes = mix64(lanes[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 8)])
        long_words = np.flatnonzero(self.lengths > 8)
        extra_lanes = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_lanes)
        offset = 8 * concat_ranges(1, extra_lanes)
        tail = lanes[self.starts[word_idx] + offset]
        tail &= _LOW_BYTES[np.minimum(self.lengths[word_idx] - offset, 8)]
        hashes[long_words] += row_sums(
            mix64(mix64(tail) + offset.view(np.uint64)), lengths_to_offsets(extra_lanes)
        )
        return hashes + self.lengths.view(np.uint64) * GOLDEN_GAMMA


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and the per-string offsets."""
    utf32_bytes = Texts.of(column).data.tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(column).to_numpy()
    )


def eight_byte_lanes(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def ngram_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each `size`-word n-gram within a text, and the per-text offsets."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete n-gram of `size` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = word_hashes[:count].copy()
    for offset in range(1, size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)
