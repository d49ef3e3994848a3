"""Partition suffixes into buckets so that suffixes with the same prefix share a bucket.

A suffix's *minimizer* is the fixed-length substring with the smallest hash within its first
``depth`` bytes, and that hash is its bucket key. Consecutive suffixes usually share a minimizer, so
a bucket consists of *runs* of suffixes, and each run stores its text only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from depotwise.llm.arrays import changes, concat_aranges, chunk_by_size, mixed

# Text is hashed in blocks that fit in the CPU cache.
_BLOCK_BYTES = 1 << 16


class Passage(NamedTuple):
    """A slice of the document in input ``row``, beginning at byte offset ``start``."""

    row: int
    start: int
    text: bytes


@dataclass(frozen=True)
class SuffixRuns:
    """Runs of suffixes at document offsets ``[start, stop)``, stored as parallel arrays."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    bucket: np.ndarray
    # Whether the minimizer repeats within the run, so that its own suffixes may share a prefix.
    recurs: np.ndarray
    text: list[bytes]


def split_into_runs(
    passages: Iterable[Passage], depth: int, minimizer_len: int
) -> Iterator[SuffixRuns]:
    """Yield runs covering every suffix of the passages that is at least ``depth`` bytes long."""
    chunks = (
        Passage(row, start + offset, text[offset : offset + _BLOCK_BYTES + depth - 1])
        for row, start, text in passages
        for offset in range(0, len(text) - depth + 1, _BLOCK_BYTES)
    )
    for block in chunk_by_size(chunks, lambda chunk: len(chunk.text), _BLOCK_BYTES):
        yield _build_runs(block, depth, minimizer_len)


def _build_runs(chunks: list[Passage], depth: int, minimizer_len: int) -> SuffixRuns:
    rows, doc_offsets, texts = zip(*chunks, strict=True)
    text = b"".join(texts)
    sizes = np.array([len(chunk_text) for chunk_text in texts])
    chunk_starts = np.cumsum(sizes) - sizes
    suffix_limits = chunk_starts + sizes - depth + 1

    window_size = depth - minimizer_len + 1
    hashes = _rolling_hashes(text, minimizer_len)
    minimizer_positions = _sliding_argmin(hashes, window_size)
    buckets = hashes[minimizer_positions].view(np.int64)

    edges = np.unique(
        np.concatenate([np.flatnonzero(changes(buckets)), chunk_starts, suffix_limits])
    )
    chunk_indices = np.searchsorted(chunk_starts, edges[:-1], "right") - 1
    # Drop suffixes that cross into the next chunk; split periodic text into runs of ``window_size``.
    run_counts = np.where(
        edges[:-1] < suffix_limits[chunk_indices], -(-np.diff(edges) // window_size), 0
    )
    starts = (
        np.repeat(edges[:-1], run_counts) + concat_aranges(run_counts) * window_size
    )
    stops = np.minimum(starts + window_size, np.repeat(edges[1:], run_counts))
    chunk_indices = np.repeat(chunk_indices, run_counts)

    block_to_doc_offsets = (np.array(doc_offsets) - chunk_starts)[chunk_indices]
    bounds = zip(starts.tolist(), (stops + depth - 1).tolist(), strict=True)
    return SuffixRuns(
        row=np.array(rows)[chunk_indices],
        start=starts + block_to_doc_offsets,
        stop=stops + block_to_doc_offsets,
        bucket=buckets[starts],
        recurs=minimizer_positions[starts] != minimizer_positions[stops - 1],
        text=[text[begin:end] for begin, end in bounds],
    )


def _rolling_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at every position, using prefix doubling."""
    current_width = 8 if width >= 8 else 1
    words = np.ndarray(
        len(text) - current_width + 1, f"<u{current_width}", text, strides=1
    )
    hashes = words.astype(np.uint64)
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mixed(hashes[:-step]) + hashes[step:]
        current_width += step
    return mixed(hashes)


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each window, comparing only the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    packed_minima = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < window_size:
        step = min(current_width, window_size - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & index_mask).view(np.int64)
