"""Vectorised tokenisation and word hashing for batches of texts, without creating a Python object per word.

Words and n-grams are compared by 64-bit hashes. The probability that a given hash collides with any of ten billion
others is below one in a billion.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# An odd multiplier with well-distributed bits (2^64 / golden ratio), and the two SplitMix64 finaliser multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64

_WHITESPACE_BYTES = string.whitespace.encode()
_ALPHANUMERIC_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# Each table maps a UTF-8 byte to a character class. A word is a run of bytes of the same non-zero class.
NON_WHITESPACE_TABLE = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte in _ALPHANUMERIC_BYTES for byte in range(256))
ALPHANUMERIC_OR_SYMBOL_TABLE = bytes(
    0 if byte in _WHITESPACE_BYTES else 1 if byte in _ALPHANUMERIC_BYTES else 2
    for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def get_utf8_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the byte offsets that delimit each text."""
    _, offsets_buffer, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `offsets[t]` and at word `bounds[t]`.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes, lower: bool = True) -> "Words":
        """Tokenise `texts` by the character classes in `class_table`. `lower` only lowercases ASCII letters."""
        data, offsets = get_utf8_buffers(texts)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        return cls(
            data.lower() if lower else data,
            offsets,
            boundaries[word_runs],
            boundaries[word_runs + 1],
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return self._hash(self.starts, self.ends - self.starts)

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        return self._hash(self.starts, np.minimum(self.ends - self.starts, n_bytes))

    def suffix_hashes(self, n_bytes: int) -> np.ndarray:
        lengths = np.minimum(self.ends - self.starts, n_bytes)
        return self._hash(self.ends - lengths, lengths)

    def follows(self) -> np.ndarray:
        """Return a mask of the words that have a preceding word in the same text."""
        return np.diff(self.owners, prepend=-1) == 0

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word indices of each run of true values in `mask`. Runs never cross texts."""
        continues_run = mask & np.roll(mask, 1) & self.follows()
        return np.flatnonzero(mask & ~continues_run), np.flatnonzero(
            mask & ~np.roll(continues_run, -1)
        )

    def characters(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans (`first` through `last`) to half-open character offsets within their texts."""
        continuation_bytes = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.stack(
            [self.offsets[self.owners[first]], self.starts[first], self.ends[last]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return start - text_start, end - text_start

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash byte ranges in 8-byte chunks, using a strided view with a uint64 at every byte offset."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        hashes = mix64(
            (lengths.astype(np.uint64) * GOLDEN_RATIO_64)
            ^ (chunks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    chunks[starts[pending] + offset]
                    & _BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : starts[index] + lengths[index]]
            )
        return hashes
