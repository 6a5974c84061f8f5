"""Vectorised splitting of texts into word byte ranges, and hashing of words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from deedlake.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    mix64,
    offsets_of,
    group_indices,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def pack_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack up to the first eight bytes of each range into a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


@dataclass(frozen=True)
class Words:
    """Word byte ranges: word `i` is `data[starts[i]:ends[i]]`, and text `t` spans words `bounds[t]:bounds[t + 1]`."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts on runs of ASCII `separators`. Null texts produce no words."""
        data, offsets = bytes_and_offsets(texts)
        in_word = np.frombuffer(
            data.tobytes().translate((~build_byte_mask(separators)).tobytes()), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, in_word, starts, ends, np.searchsorted(starts, offsets), offsets
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return group_indices(self.counts)

    def sequence_starts(self, length: int) -> np.ndarray:
        """Return the starting word index of every n-gram of `length` words that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given word's text index and its position within that text."""
        text_indices = np.searchsorted(self.bounds, word_indices, "right") - 1
        return text_indices, (word_indices - self.bounds[text_indices]).astype(np.int32)

    def strings(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[self.in_word], offsets_of(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(pack_bytes(self.data, self.starts, lengths)) + lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_blocks)
        offsets = 8 * concat_ranges(1, n_blocks)
        tail_hashes = mix64(
            pack_bytes(
                self.data,
                self.starts[word_indices] + offsets,
                lengths[word_indices] - offsets,
            )
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_hashes + offsets.astype(np.uint64)), offsets_of(n_blocks)[:-1]
        )
        return mix64(hashes)


class SequenceHasher:
    """Polynomial rolling hash over a sequence of word hashes, with constant-time range queries."""

    def __init__(self, word_hashes: np.ndarray, seed: int = 1):
        base = int(mix64(np.array([seed]))[0]) & ~7 | 3
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * self._powers(base, len(word_hashes)), out=self._sums[1:]
        )
        self._shifts = self._powers(pow(base, -1, 2**64), len(word_hashes))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash non-empty half-open ranges, returning signed integers to match Spark's bigint type."""
        return ((self._sums[ends] - self._sums[starts]) * self._shifts[starts]).view(
            np.int64
        )
