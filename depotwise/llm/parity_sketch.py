"""Parity sketches of shingle sets.

Each shingle flips one of 2**64 bits, selected by its hash. Shingles common to two sets cancel out,
so the Hamming distance between two sketches is at most the size of the sets' symmetric difference.
This bound is used in two ways:

- When split into segments, the sketches of sets that differ in ``d`` shingles differ in at most
  ``d`` segments. Among any ``d + 1`` segments of one sketch, at least one therefore matches the
  other sketch. A segment's *signature* is the XOR of the indices of its set bits.
- When *XOR-folded* to a few 64-bit words, a sketch preserves the bound and is cheap to compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import xxhash

from depotwise.llm.arrays import HASH_MULTIPLIER, changes

FOLDED_WORDS = 16
# The low bits of a signature encode its size band.
BAND_BITS = 6
BAND_MASK = (1 << BAND_BITS) - 1

# Sets of up to 2**6 shingles share one band, with enough segments that shingles rarely collide.
_FIRST_BAND = 6
_FIRST_BAND_SEGMENT_BITS = 32


class BandedSketch(NamedTuple):
    """A sketch's segment signatures in the size band for sets of up to ``2**band`` shingles."""

    band: int
    # Maximum number of segments in which a similar set in this band can differ.
    tolerance: int
    signatures: np.ndarray


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match texts whose ``words``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``words`` words is a single shingle. A text with no words has no shingles and matches nothing.
    Thresholds below 60 percent are rejected, as similar sets could differ in nearly every segment.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 60 <= self.percent <= 100:
            raise ValueError("words must be positive and percent from 60 to 100")

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.words, len(words)))), strict=False)
        )

    def of(self, left: set, right: set) -> float | None:
        """Return the Jaccard similarity of two shingle sets, or None if it is below the threshold."""
        intersection = len(left & right)
        union = len(left) + len(right) - intersection
        return (
            intersection / union
            if intersection and 100 * intersection >= self.percent * union
            else None
        )

    def sketch(self, text: bytes) -> np.ndarray:
        """Return the text's sketch as the sorted indices of its set bits."""
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        num_shingles = max(1, len(words) - self.words + 1)
        bits = hashes[:num_shingles]
        for offset in range(1, min(self.words, len(words))):
            bits = bits * HASH_MULTIPLIER + hashes[offset : offset + num_shingles]
        bits.sort()
        return bits[changes(bits)]

    def banded(self, sketch: np.ndarray) -> Iterator[BandedSketch]:
        """Yield signatures for the sketch's own band and any higher band that could hold a match."""
        if not (size := len(sketch)):
            return
        max_match_size = size * 100 // self.percent
        for band in range(_band_for_size(size), _band_for_size(max_match_size) + 1):
            combined_size = size + min(max_match_size, 1 << band)
            tolerance = combined_size * (100 - self.percent) // (100 + self.percent)
            segment_ids = sketch >> np.uint64(64 - self._segment_bits(band))
            segment_starts = np.flatnonzero(changes(segment_ids))
            signatures = np.bitwise_xor.reduceat(sketch.view(np.int64), segment_starts)
            # Empty segments are skipped because they would match everywhere. Two similar sets that
            # share no other segment both have at most ``tolerance`` non-empty segments, so a
            # sentinel signature puts them in the same bucket.
            if len(signatures) <= tolerance:
                signatures = np.append(signatures, 0)
            yield BandedSketch(band, tolerance, signatures & ~BAND_MASK | band)

    def _segment_bits(self, band: int) -> int:
        """Return log2 of a segment count at which non-empty segments well exceed the tolerance."""
        if band == _FIRST_BAND:
            return _FIRST_BAND_SEGMENT_BITS
        num_segments = 1.5 * (1 << band) * (100 - self.percent) / self.percent
        return math.ceil(math.log2(max(2, num_segments)))


def folded(sketch: np.ndarray) -> np.ndarray:
    """XOR-fold the sketch to :data:`FOLDED_WORDS` 64-bit words."""
    width = 64 * FOLDED_WORDS
    flip_counts = np.bincount(sketch.view(np.int64) >> 16 & width - 1, minlength=width)
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)


def _band_for_size(size: int) -> int:
    return max(_FIRST_BAND, (size - 1).bit_length())
