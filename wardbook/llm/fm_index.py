"""An FM-index over one shard of word ids. All operations are vectorized over arrays of queries."""

import numpy as np

from wardbook.llm.arrays import counts_to_offsets, find_run_starts, unnest_indices

SAMPLE_INTERVAL = 16


class RankBitVector:
    """A packed bit vector that answers rank queries from prefix popcounts of its 64-bit words."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each position to the next wavelet matrix level, where zeros precede ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """Answers rank and access queries on a sequence, using one bit vector per symbol bit.

    Uses the wavelet matrix layout, in which the nodes of a level are concatenated into one vector.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range(max(alphabet_size - 1, 1).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = find_run_starts(symbols)
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(positions, (symbols & (1 << level)) != 0)
        return positions - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bit_vector in enumerate(self._levels):
            bits = bit_vector.at(positions)
            symbols |= bits.astype(np.int64) << level
            positions = bit_vector.descend(positions, bits)
        return symbols, positions - self._leaf_starts[symbols]


class FmIndex:
    """A phrase search index over a sequence of positive symbols. The sequence is not retained.

    Stores the Burrows-Wheeler transform as a wavelet tree, plus a suffix array sampled every
    `SAMPLE_INTERVAL` text positions.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        counts = np.bincount(text)
        self._smaller = counts_to_offsets(counts)
        self._preceding = WaveletTree(text[suffix_array - 1], len(counts))
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and start position of every occurrence of each row of `phrases`.

        Every symbol in a phrase must occur somewhere in the sequence.
        """
        phrase_ids, bounds = self.search(phrases)
        range_idx, offsets = unnest_indices(bounds[1] - bounds[0])
        return phrase_ids[range_idx], self._locate(bounds[0][range_idx] + offsets)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and suffix array ranges of matching phrases, using backward search."""
        phrase_ids = np.arange(len(phrases))
        bounds = self._smaller[phrases[:, -1] + np.array([[0], [1]])]
        for column in reversed(range(phrases.shape[1] - 1)):
            symbols = phrases[phrase_ids, column]
            bounds = self._smaller[symbols] + self._preceding.rank(symbols, bounds)
            has_match = bounds[0] < bounds[1]
            phrase_ids = phrase_ids[has_match]
            bounds = bounds[:, has_match]
        return phrase_ids, bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping each back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` must end with a unique 0 sentinel."""
    length = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_len = 63 // symbol_bits
    keys = np.zeros(length, np.int64)
    padded = np.pad(text, (0, prefix_len))
    for offset in range(prefix_len):
        keys = keys << symbol_bits | padded[offset : offset + length]

    suffix_array = np.arange(length)
    ranks = np.empty(length, np.int64)
    tied = np.arange(length)
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = sorted_suffixes = suffix_array[tied[order]]
        run_starts = find_run_starts(keys[order])
        run_lengths = np.diff(run_starts, append=len(tied))
        ranks[sorted_suffixes] = np.repeat(tied[run_starts], run_lengths)
        # Re-sort only the suffixes that are still tied, by the rank `prefix_len` symbols ahead.
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = (
            ranks[suffix_array[tied]] * length + ranks[suffix_array[tied] + prefix_len]
        )
        prefix_len *= 2
    return suffix_array
