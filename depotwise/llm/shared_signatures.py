"""Find the sketch signatures that occur in more than one document.

A corpus has nearly as many signatures as words, and almost all occur once. They are shuffled as
packed arrays, which is much cheaper than one row each, and only the shared ones are shuffled back.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depotwise.llm.arrays import (
    is_singleton_group,
    to_list_array,
    changes,
    chunk_by_size,
    mixed,
)
from depotwise.llm.parity_sketch import BAND_BITS, BAND_MASK, ShingleSimilarity

Batches = Iterator[pa.RecordBatch]
# Parallel arrays of signatures and their document ids.
Entries = tuple[np.ndarray, np.ndarray]

_PACKED_SCHEMA = "bin bigint, signatures binary, owners binary"
_SIGNATURE_LIST_SCHEMA = "doc_id bigint, band int, signatures array<bigint>"


def find_shared_signatures(
    texts: DataFrame,
    similarity: ShingleSimilarity,
    num_signatures: int,
    block: int = 1 << 20,
    fan_out: int = 4096,
) -> DataFrame:
    """Return, per ``doc_id`` and ``band``, the ``signatures`` that also occur in another row.

    ``texts`` has ``num_signatures`` signatures in total, and a task holds about ``block`` of them
    at a time. Each block is partitioned into at most ``fan_out`` bins to keep the packed arrays
    long; if more bins are needed, each bin is partitioned again.
    """
    bins = max(
        texts.sparkSession.sparkContext.defaultParallelism, num_signatures / block
    )
    num_passes = max(1, math.ceil(math.log(bins, fan_out)))
    fan_out_per_pass = math.ceil(bins ** (1 / num_passes))

    def sketch_and_partition(batches: Batches) -> Batches:
        rows = (
            (doc_id.as_py(), text.as_py())
            for batch in batches
            for doc_id, text in zip(*batch.columns, strict=True)
        )
        entries = (
            (view.signatures, np.full(len(view.signatures), doc_id))
            for (doc_id, text), _ in groupby(rows)
            for view in similarity.banded(similarity.sketch(text))
        )
        return _partition_entries(entries, fan_out_per_pass, block)

    def repartition_entries(batches: Batches, bins: int) -> Batches:
        return _partition_entries(
            (entries for batch in batches for entries in _unpack_entries(batch)),
            bins,
            block,
        )

    # Sort on all columns so duplicate rows are sketched once and task retries build the same blocks.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    packed = sorted_texts.mapInArrow(sketch_and_partition, _PACKED_SCHEMA)
    for pass_index in range(1, num_passes):
        by_bin = packed.repartition("bin").sortWithinPartitions(packed.columns)
        packed = by_bin.mapInArrow(
            partial(repartition_entries, bins=fan_out_per_pass ** (pass_index + 1)),
            _PACKED_SCHEMA,
        )
    by_document = packed.groupBy("bin").applyInArrow(
        lambda table: _filter_shared_entries(table, fan_out_per_pass**num_passes),
        _PACKED_SCHEMA,
    )
    return by_document.groupBy("bin").applyInArrow(
        _group_signatures_by_document, _SIGNATURE_LIST_SCHEMA
    )


def _partition_entries(entries: Iterable[Entries], bins: int, block: int) -> Batches:
    for parts in chunk_by_size(entries, lambda part: len(part[0]) + 16, block):
        yield _partition_by_signature(*_concat_entries(parts), bins)


def _partition_by_signature(
    signatures: np.ndarray, doc_ids: np.ndarray, bins: int
) -> pa.RecordBatch:
    """Partition a block's signatures into bins by value.

    A signature is sent to its own bin once per block, however many documents contain it. If it
    repeats within the block, it is known to be shared, and all its entries are also sent to a
    salted bin that varies by block, to avoid skew.
    """
    order = np.argsort(signatures)
    is_group_start = changes(signatures[order])
    distinct_indices = np.sort(order[is_group_start])
    entry_indices = np.concatenate(
        [distinct_indices, np.sort(order[~is_singleton_group(is_group_start)])]
    )
    partition_keys = signatures[entry_indices] >> BAND_BITS
    partition_keys[len(distinct_indices) :] += signatures.sum() >> BAND_BITS
    return _pack_entries(
        signatures[entry_indices], doc_ids[entry_indices], partition_keys, bins
    )


def _filter_shared_entries(packed: pa.Table, bins: int) -> pa.Table:
    """Keep a bin's entries that have a duplicate signature and repartition them by document id."""
    signatures, doc_ids = _concat_entries(_unpack_entries(packed))
    indices = np.argsort(signatures)
    indices = np.sort(indices[~is_singleton_group(changes(signatures[indices]))])
    partition_keys = mixed(doc_ids[indices].view(np.uint64))
    return pa.table(
        _pack_entries(signatures[indices], doc_ids[indices], partition_keys, bins)
    )


def _group_signatures_by_document(packed: pa.Table) -> pa.Table:
    signatures, doc_ids = _concat_entries(_unpack_entries(packed))
    order = np.lexsort((signatures, signatures & BAND_MASK, doc_ids))
    order = order[changes(signatures[order]) | changes(doc_ids[order])]
    signatures = signatures[order]
    doc_ids = doc_ids[order]
    bands = (signatures & BAND_MASK).astype(np.int32)
    starts = np.flatnonzero(changes(doc_ids) | changes(bands))
    signature_lists = to_list_array(signatures, starts)
    return pa.table(
        {
            "doc_id": doc_ids[starts],
            "band": bands[starts],
            "signatures": signature_lists,
        }
    )


def _pack_entries(
    signatures: np.ndarray, doc_ids: np.ndarray, partition_keys: np.ndarray, bins: int
) -> pa.RecordBatch:
    partition_keys = (partition_keys % bins).astype(np.min_scalar_type(bins))
    order = np.argsort(partition_keys, kind="stable")
    starts = np.flatnonzero(changes(partition_keys[order]))
    indices_per_bin = np.split(order, starts)[1:]
    # Split the ids into byte planes, which compress very well for neighbouring documents.
    byte_planes = (
        doc_ids[indices].view(np.uint8).reshape(-1, 8).T for indices in indices_per_bin
    )
    return pa.record_batch(
        {
            "bin": partition_keys[order[starts]].astype(np.int64),
            "signatures": pa.array(
                [signatures[indices].tobytes() for indices in indices_per_bin],
                pa.binary(),
            ),
            "owners": pa.array(
                [planes.tobytes() for planes in byte_planes], pa.binary()
            ),
        }
    )


def _unpack_entries(packed: pa.RecordBatch | pa.Table) -> Iterator[Entries]:
    for signatures, doc_ids in zip(packed["signatures"], packed["owners"], strict=True):
        byte_planes = np.frombuffer(doc_ids.as_py(), np.uint8).reshape(8, -1)
        yield np.frombuffer(signatures.as_py(), np.int64), byte_planes.T.ravel().view(
            np.int64
        )


def _concat_entries(parts: Iterable[Entries]) -> Entries:
    signatures, doc_ids = zip(*parts, strict=True)
    return np.concatenate(signatures), np.concatenate(doc_ids)
