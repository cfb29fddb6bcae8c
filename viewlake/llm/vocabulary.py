"""Byte-level BPE encoding and decoding of text batches within a Spark task.

BPE merges are delegated to the tokenizers library. Since most words repeat, texts are split at
boundaries that the library's pre-tokenizer always uses, and each distinct piece is encoded once.
"""

from __future__ import annotations

import json
import os
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from viewlake.llm.arrays import lengths_to_offsets
from viewlake.llm.texts import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 32
_PIECES_PER_CALL = 2000
_ID_BYTES = 4


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send executors a tokenizer file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

    Raises ValueError unless it is plain byte-level BPE, whose tokens spell out the text.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    content = Path(path).read_text(encoding="utf-8")
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["model"]["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast({"json": content})


class Vocabulary:
    """Batch encoder and decoder whose output exactly matches the tokenizers library."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        token_bytes = _token_bytes(self._tokenizer)
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._lengths = np.array([len(token) for token in token_bytes])
        self._pieces: dict[bytes, bytes] = {}
        self.begins_character = np.array(
            [token[0] & 0xC0 != 0x80 for token in token_bytes]
        )

    @classmethod
    def shared_by(cls, tokenizer: Broadcast) -> Vocabulary:
        """Return the vocabulary for a broadcast tokenizer, cached on each worker across tasks."""
        if "loaded" not in tokenizer.value:
            tokenizer.value["loaded"] = cls(tokenizer.value["json"])
        return tokenizer.value["loaded"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        batch = Texts.of(texts)
        boundaries = _find_safe_boundaries(batch)
        pieces = Texts(batch.data, boundaries).to_arrow().dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        packed = Texts.of(self._packed_ids(distinct_pieces).take(pieces.indices))
        offsets = packed.bounds[np.searchsorted(boundaries, batch.bounds)] // _ID_BYTES
        return packed.data.view(np.int32), offsets

    def encode_again(self, ids: np.ndarray) -> np.ndarray:
        """Decode `ids` and re-encode them as one text. They must form complete UTF-8 characters."""
        text = Texts.of(self._spellings.take(ids)).data.tobytes().decode()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of ids, keeping special tokens. Invalid UTF-8 becomes U+FFFD."""
        tokens = Texts.of(self._spellings.take(ids))
        rows = Texts(tokens.data, tokens.bounds[offsets]).to_arrow().to_pylist()
        return pa.array([row.decode(errors="replace") for row in rows], pa.string())

    def _packed_ids(self, pieces: np.ndarray) -> pa.Array:
        """Return each distinct piece's token ids as packed int32 bytes, encoding cache misses."""
        if len(self._pieces) > _MAX_CACHED_PIECES:
            # Evict the newest entries, since frequent pieces tend to be cached first.
            self._pieces = dict(
                islice(self._pieces.items(), _MAX_CACHED_PIECES * 2 // 3)
            )
        packed = list(map(self._pieces.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            indices = cache_misses[start : start + _PIECES_PER_CALL]
            uncached = pieces[indices]
            for index, piece, ids in zip(
                indices, uncached, self._encode_pieces(uncached)
            ):
                packed[index] = ids
                if len(piece) <= _MAX_CACHED_PIECE_BYTES:
                    self._pieces[piece] = ids
        return pa.array(packed, pa.large_binary())

    def _encode_pieces(self, pieces: np.ndarray) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [[piece.decode() for piece in pieces]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.int32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._lengths[ids]),
            lengths_to_offsets(list(map(len, pieces))),
        )
        packed = Texts(ids.view(np.uint8), offsets * _ID_BYTES)
        return packed.to_arrow().to_numpy(zero_copy_only=False)


def _find_safe_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets that are token boundaries regardless of context.

    These occur at text boundaries, between a visible character and a space or line feed, between a
    lower-case letter and a full stop or comma, and after a single line feed.
    """
    data = texts.data
    is_printable = (data > 0x20) & (data < 0x7F)
    # UTF-8 characters with these leading bytes are never whitespace.
    ends_visible_char = is_printable.copy()
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_visible_char[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    is_line_feed = data == ord("\n")
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (is_line_feed | (data == ord(" ")))[1:]
    is_boundary[1:-1] |= (
        is_lowercase[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    )
    is_boundary[2:-1] |= ends_visible_char[:-2] & is_line_feed[1:-1] & is_printable[2:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id.

    A byte-level vocabulary maps printable Latin-1 bytes to themselves and all other bytes to
    code points starting at 256.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    added_tokens = tokenizer.get_added_tokens_decoder()
    return [
        (
            added_tokens[token_id].content.encode()
            if token_id in added_tokens
            else tokenizer.id_to_token(token_id).translate(to_latin).encode("latin-1")
        )
        for token_id in range(tokenizer.get_vocab_size())
    ]
