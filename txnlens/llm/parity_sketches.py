"""Word shingling and parity sketches for finding candidate pairs of similar sets.

A sketch is an array of blocks. Each shingle hash is XORed into one block, so shingles shared by two
sets cancel out, and each shingle in their symmetric difference changes at most one block. The
block-level Hamming distance between two sketches is therefore a lower bound on that difference.
The same bound holds at the bit level for the compact sketch, where each shingle flips a single bit.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnlens.llm.batches import Words, sizes_to_offsets, splitmix64

# Use more blocks than the pigeonhole principle requires, so frequent blocks can be skipped.
_BLOCKS_PER_DIFFERENCE = 1.5
_EXTRA_BLOCKS = 16
_COMPACT_BITS_PER_SHINGLE = 4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard index of their word shingles is at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words produces one shingle, and a text with no words produces none.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                f"Shingles need a word, and the threshold must be 0.5 to 1: {self}"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding cannot drop pairs on the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes for each text."""
        words = Words.split(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        words_after = (
            np.repeat(words.bounds[1:], words.counts) - np.arange(len(word_hashes)) - 1
        )
        shingles = word_hashes.copy()
        for step in range(1, self.shingle_words):
            shingles *= _ODD_MULTIPLIER
            shingles[:-step] += word_hashes[step:] * (words_after[:-step] >= step)
        shingles = splitmix64(shingles)
        return [
            _sorted_distinct(
                shingles[start:stop][: max(stop - start - self.shingle_words, 0) + 1]
            )
            for start, stop in pairwise(words.bounds.tolist())
        ]

    def allowed_difference(
        self, size: int, other_size: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the maximum symmetric difference between similar sets of the given sizes."""
        numerator, denominator = self._ratio
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty sets from ``shingle_sets`` meet the threshold."""
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return len(left) + len(right) - 2 * overlap <= self.allowed_difference(
            len(left), len(right)
        )

    def block_keys(self, shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Return the block keys, and how many can be skipped, for each size band of a set.

        A band covers the sizes below a power of two. A pair is compared in the band of its larger
        set, so each set belongs to one or two bands. If two sets differ by at most ``d`` shingles,
        at least one of any ``d + 1`` blocks must match, so the rest can be skipped. Empty blocks
        also match between unrelated sets, so they are included only to reach that minimum.
        """
        numerator, denominator = self._ratio
        size = len(shingles)
        max_match_size = len(shingles) * denominator // numerator
        sketches = []
        for band in range(max(size.bit_length(), 1), max_match_size.bit_length() + 1):
            band_max = (1 << band) - 1
            min_blocks = (
                self.allowed_difference(size, min(max_match_size, band_max)) + 1
            )
            width = int(
                _BLOCKS_PER_DIFFERENCE * self.allowed_difference(band_max, band_max)
            )
            blocks = np.zeros(width + _EXTRA_BLOCKS, np.uint64)
            np.bitwise_xor.at(blocks, shingles % np.uint64(len(blocks)), shingles)
            indices = np.flatnonzero(blocks)
            if len(indices) < min_blocks:
                indices = np.append(indices, np.flatnonzero(blocks == 0))[:min_blocks]
            position_hashes = (indices + (band << 48)).astype(
                np.uint64
            ) * _ODD_MULTIPLIER
            sketches.append(
                (blocks[indices] + position_hashes, len(indices) - min_blocks)
            )
        return sketches


def compact_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one bit sketch per set, as a row of 64-bit words where each shingle flips one bit."""
    sizes = np.array(list(map(len, shingle_sets)))
    width = int(_COMPACT_BITS_PER_SHINGLE * sizes.mean()) // 64 + 1
    word, bit = np.divmod(
        np.concatenate(shingle_sets) % np.uint64(64 * width), np.uint64(64)
    )
    sketches = np.zeros(len(shingle_sets) * width, np.uint64)
    row_offsets = np.repeat(np.arange(len(shingle_sets)) * width, sizes)
    np.bitwise_xor.at(
        sketches, row_offsets + word.astype(np.int64), np.uint64(1) << bit
    )
    return sketches.reshape(len(shingle_sets), width)


def to_signed_list_array(hashes: list[np.ndarray]) -> pa.Array:
    """Convert arrays of unsigned hashes to an Arrow list array of signed integers."""
    values = np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64)
    offsets = sizes_to_offsets(np.array(list(map(len, hashes))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
