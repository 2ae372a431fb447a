"""Vectorized word tokenization and hashing of tokens and token windows for a batch of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from wardbook.llm.arrays import (
    counts_to_offsets,
    splitmix64,
    unnest_indices,
    encode_utf8,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Matches WHITE_SPACE-delimited tokens, for use with Spark's regex functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bases for two independent rolling hashes. Both are odd, so they are invertible modulo 2**64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """Word tokens for a batch of texts, stored as `starts`/`ends` byte ranges in a shared buffer.

    Text i begins at byte `text_starts[i]` and spans tokens `offsets[i]` to `offsets[i + 1]`.
    A null text has no tokens. `fold_case` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        self.texts = encode_utf8(texts)
        # Pad the buffer so an 8-byte read from the start of any token stays in bounds.
        data = b" ".join([b"", *self.texts, b" " * 8])
        self._data = data.lower() if fold_case else data
        self._separators = separators
        is_word_byte = bytes(byte not in separators for byte in range(256))
        word_mask = np.frombuffer(data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = counts_to_offsets([len(text) + 1 for text in self.texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return all tokens as an Arrow binary array."""
        token_bytes = self._data.translate(None, self._separators)
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(token_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return splitmix64(
                content + remaining.view(np.uint64) * np.uint64(HASH_BASES[0])
            )

        hashes = hash_blocks(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        long_idx, block_idx = unnest_indices((lengths[long_tokens] - 1) // 8)
        token_idx = long_tokens[long_idx]
        offset = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            token_idx,
            hash_blocks(self.starts[token_idx] + offset, lengths[token_idx] - offset),
        )
        return hashes


def rolling_hashes(
    tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Compute the Rabin-Karp polynomial hash, modulo 2**64, of each non-empty token window.

    Uses prefix sums, so each window takes constant time regardless of its length.
    """
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[stops] - prefix_sums[starts]) * powers[stops - 1]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than `width` words yields a single shingle,
    and a text with no words yields none.
    """
    tokens = TokenizedTexts(texts, fold_case=True)
    counts = np.maximum(tokens.counts - width + 1, tokens.counts > 0)
    text_idx, position = unnest_indices(counts)
    starts = tokens.offsets[text_idx] + position
    stops = np.minimum(starts + width, tokens.offsets[text_idx + 1])
    shingles = splitmix64(rolling_hashes(tokens.hashes(), starts, stops)).view(np.int64)
    for start, stop in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    is_distinct = position == 0
    is_distinct[1:] |= shingles[1:] != shingles[:-1]
    return shingles[is_distinct], counts_to_offsets(
        np.bincount(text_idx[is_distinct], minlength=len(counts))
    )
