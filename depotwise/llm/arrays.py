"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# With long texts, Spark's default Arrow batch uses hundreds of megabytes in a Python worker.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def chunk_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, ending each once its size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def is_singleton_group(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in single-element groups, given a mask of group starts."""
    return is_group_start & np.append(is_group_start[1:], True)[: len(is_group_start)]


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_list_array(values: np.ndarray, start_offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``start_offsets``."""
    return pa.ListArray.from_arrays(
        np.append(start_offsets, len(values)).astype(np.int32), values
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a fast, bijective multiply-xorshift mixer."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
