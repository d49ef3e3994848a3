"""Bucketed suffix sorting using a difference cover sample.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
For any two positions, some shift smaller than the cover's period maps both to sampled positions.
Once the sample is ranked, two suffixes can be compared in constant time regardless of their common
prefix length, and no suffix needs a sort key as long as the sort depth.
"""

from __future__ import annotations

import numpy as np

from depotwise.llm.arrays import is_singleton_group, changes

# Perfect difference covers by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_RADIX_BYTES = 5


class DifferenceCoverSample:
    """Ranks of sampled suffixes, used to compare any two suffixes on the first ``depth`` bytes."""

    def __init__(self, text: bytes, depth: int) -> None:
        self._period = period = max(
            p for p in DIFFERENCE_COVERS if p == 1 or 4 * p <= depth
        )
        self._depth = depth
        self._text = text + bytes(3 * period)
        cover = np.array(DIFFERENCE_COVERS[period])

        residues = np.arange(period)
        is_sampled = np.isin((residues[:, None] + residues) % period, cover)
        self._shift = (is_sampled[:, None, :] & is_sampled[None, :, :]).argmax(axis=2)

        positions = (np.arange(0, len(text), period)[:, None] + cover).ravel()
        self._rank = np.zeros(len(self._text), np.int32)
        self._rank[positions] = self._ranks(positions, len(cover), depth - period + 1)

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 for each pair of suffixes. Both need at least ``depth`` bytes."""
        shift = self._shift[left % self._period, right % self._period]
        order = np.sign(self._rank[left + shift] - self._rank[right + shift])

        # The ranks miss less than one period at each end, so compare those bytes directly.
        ties = np.flatnonzero(order == 0)
        tail_offset = self._depth - self._period
        order[ties] = self._compare_period(
            left[ties] + tail_offset, right[ties] + tail_offset
        )
        head_order = self._compare_period(left, right)
        return np.where(head_order != 0, head_order, order)

    def _ranks(self, positions: np.ndarray, cover_size: int, length: int) -> np.ndarray:
        """Rank the sampled suffixes on their first ``length`` bytes using prefix doubling.

        This relies on a sampled position plus a multiple of the period also being sampled.
        """
        width = self._period + length % self._period
        ranks = np.unique(self._strings(width)[positions], return_inverse=True)[1]
        while width < length:
            num_periods = min(width, length - width) // self._period
            shifted_ranks = np.roll(ranks, -num_periods * cover_size)
            ranks = np.unique(ranks * len(ranks) + shifted_ranks, return_inverse=True)[
                1
            ]
            width += num_periods * self._period
        return ranks

    def _compare_period(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        substrings = self._strings(self._period)
        left_bytes = substrings[left]
        right_bytes = substrings[right]
        return (left_bytes > right_bytes).astype(np.int32) - (left_bytes < right_bytes)

    def _strings(self, width: int) -> np.ndarray:
        """Return a sliding-window view of the ``width`` bytes starting at each position."""
        return np.ndarray(
            len(self._text) - width + 1, f"S{width}", self._text, strides=1
        )


def sort_suffixes(
    text: bytes, suffixes: np.ndarray, bucket_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated per-bucket suffix arrays, sorted on the first ``depth`` bytes.

    ``suffixes`` are positions with at least ``depth`` bytes remaining, and ``bucket_ids`` are small
    integers. Also returns a mask of the sorted suffixes that differ from their predecessor. The
    leading bytes are packed into an integer sort key; ties are resolved by a three-way quicksort
    vectorized across all groups.
    """
    data = np.frombuffer(text, np.uint8)
    keys = bucket_ids.astype(np.int64)
    for offset in range(min(_RADIX_BYTES, depth)):
        keys = keys << 8 | data[suffixes + offset]
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_boundary = changes(keys[order])

    sample = DifferenceCoverSample(text, depth)
    rng = np.random.default_rng(0)
    pending = np.flatnonzero(~is_singleton_group(is_boundary))
    while len(pending):
        members = suffixes[pending]
        group_ids = np.cumsum(is_boundary[pending]) - 1
        pivots = members[
            np.flatnonzero(is_boundary[pending]) + rng.integers(np.bincount(group_ids))
        ]
        comparisons = sample.compare(members, pivots[group_ids])
        keys = 3 * group_ids + comparisons
        order = np.argsort(keys, kind="stable")
        suffixes[pending], is_boundary[pending] = members[order], changes(keys[order])
        pending = pending[
            (comparisons[order] != 0) & ~is_singleton_group(is_boundary[pending])
        ]
    return suffixes, is_boundary
