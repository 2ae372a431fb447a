"""Language-agnostic document features for distinguishing prose from low-quality text."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wardbook.llm.words import HASH_BASES, WHITE_SPACE, TokenizedTexts

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITE_SPACE,
    "line_breaks": b"\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "dividers": b"|/\\_-=",
    "symbols": b"#$%&*+<>@^~`{}[]",
}
_BYTE_CLASS_MASK = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "length",
    "word_length",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text, with values in [0, 1]. Empty texts get all zeros."""
    words = TokenizedTexts(texts, fold_case=True)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in words.texts
        ]
    )
    byte_freqs = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    entropy = -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return np.diff(prefix_sums[words.offsets]) / np.maximum(words.counts, 1)

    word_hashes = words.hashes()
    word_lengths = words.ends - words.starts
    repeats_previous = word_hashes == np.roll(word_hashes, 1)
    repeats_previous[words.offsets[:-1][words.counts > 0]] = False
    base = np.uint64(HASH_BASES[0])
    trigram_hashes = (
        np.roll(word_hashes, 2) * base + np.roll(word_hashes, 1)
    ) * base + word_hashes
    bounds = list(pairwise(words.offsets.tolist()))
    return np.column_stack(
        [
            np.sqrt(byte_freqs @ _BYTE_CLASS_MASK),
            entropy / 8,
            np.minimum(np.log1p(words.counts) / 5, 1),
            np.minimum(mean_over_words(word_lengths) / 20, 1),
            mean_over_words(word_lengths <= 3),
            mean_over_words(repeats_previous),
            [_duplicate_hash_ratio(word_hashes[start:stop]) for start, stop in bounds],
            [
                _duplicate_hash_ratio(trigram_hashes[start + 2 : stop])
                for start, stop in bounds
            ],
            [_duplicate_line_ratio(text) for text in words.texts],
        ]
    )


def _duplicate_hash_ratio(hashes: np.ndarray) -> float:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1]) / max(
        len(hashes), 1
    )


def _duplicate_line_ratio(text: bytes) -> float:
    lines = text.split(b"\n")
    return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1)
