"""An FM-index over a single sequence of integer symbols. All operations are vectorized over arrays of queries."""

import numpy as np

from deskpulse.llm.tasks import lengths_to_offsets


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self._n_zeros = len(bits) - self._before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map `positions` to the next level of a wavelet tree, following the branches selected by `bits`."""
        n_ones = self.rank(positions)
        return np.where(bits, self._n_zeros + n_ones, positions - n_ones)


class FmIndex:
    """The Burrows-Wheeler transform of positive `symbols` in a wavelet tree, plus a sampled suffix array.

    One in every `sample_interval` text positions is sampled. The tree is stored as one bit vector per level, least
    significant bit first, with all left children before all right children. The leaves are therefore sorted, so
    descending from position i by symbol c ends at C[c] + rank(c, i).
    """

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        is_sampled = suffixes % sample_interval == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._size = len(text)
        self._levels = []
        bwt = text[suffixes - 1]
        for level in range(int(text.max()).bit_length()):
            is_right = bwt & (1 << level) != 0
            self._levels.append(RankBitVector(is_right))
            bwt = np.concatenate([bwt.compress(~is_right), bwt.compress(is_right)])

    def search(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each pattern, using backward search.

        Pattern `i` is `patterns[i, :lengths[i]]`. Symbols below 1 never match.
        """
        ranges = np.tile([[0], [self._size]], len(patterns))
        for pos in reversed(range(patterns.shape[1])):
            in_alphabet = (patterns[:, pos] > 0) & (
                patterns[:, pos] < 2 ** len(self._levels)
            )
            ranges[:, (pos < lengths) & ~in_alphabet] = 0
            active = np.flatnonzero((pos < lengths) & (ranges[0] < ranges[1]))
            active_ranges = ranges[:, active]
            symbols = patterns[active, pos]
            for level, bits in enumerate(self._levels):
                active_ranges = bits.descend(active_ranges, symbols >> level & 1)
            ranges[:, active] = active_ranges
        return ranges[0], ranges[1] - ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array `rows`, applying LF-mapping until each reaches a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            positions[pending] += 1
            for bits in self._levels:
                rows = bits.descend(rows, bits[rows])
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties in each pass. `text` must end in a unique 0."""
    suffixes = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = text.astype(np.int64)
    prefix_len = 1
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_len, mode="clip")
        order = np.argsort(keys)
        suffixes[tied] = starts = starts[order]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        ranks[starts] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.roll(is_group_start, -1)))
        prefix_len *= 2
    return suffixes
