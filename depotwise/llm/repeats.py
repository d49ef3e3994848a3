"""Remove long repeated substrings using a suffix array that is built bucket by bucket.

A substring is repeated if and only if its suffix shares that prefix with an adjacent suffix in the
suffix array. The full array is never materialized:

1. Every suffix is assigned to a bucket by its minimizer (:mod:`suffix_buckets`). A bucket whose
   minimizer occurs once in the corpus cannot contain duplicates and is resolved without shuffling
   any text.
2. The remaining buckets are shuffled with their text and sorted, one block at a time, using a
   difference cover (:mod:`suffix_sort`). Hashes only select buckets; equality is checked on bytes.
3. A skewed bucket that exceeds the block size, e.g. for a passage shared by many documents, has its
   runs deduplicated and is re-bucketed with a longer minimizer until it fits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from depotwise.llm.arrays import (
    is_singleton_group,
    changes,
    concat_aranges,
    chunk_by_size,
)
from depotwise.llm.columns import (
    DOCUMENT_KEY_FIELDS,
    bind_once,
    document_key,
    text_bytes,
    left_join_results,
)
from depotwise.llm.suffix_buckets import Passage, split_into_runs
from depotwise.llm.suffix_sort import sort_suffixes
from depotwise.operators.joins import broadcast_if_small, lookup_join, union_all
from depotwise.storage import MaterializeFn, materialize, scratch_tables

Batches = Iterator[pa.RecordBatch]

_RANGE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(DOCUMENT_KEY_FIELDS, pa.int64()),
        "start": "int32",
        "stop": "int32",
    }
)
_RUN_METADATA_SCHEMA = pa.schema(
    [*_RANGE_SCHEMA, ("bucket", pa.int64()), ("recurs", pa.bool_())]
)
_RUN_SCHEMA = pa.schema(
    [
        *_RANGE_SCHEMA,
        ("bucket", pa.int64()),
        ("copies", pa.int64()),
        ("text", pa.binary()),
    ]
)

# Each re-bucketing pass shrinks a suffix's minimizer window by this factor.
_NARROWING_FACTOR = 8


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Texts are processed as UTF-8. Occurrences may overlap or be in different rows, and all of them
    are removed, so a duplicate row of at least that length loses all its text. Null and empty texts
    have no bytes; ids may be null or duplicated. A task sorts at most twice ``block_bytes`` at a
    time; this setting does not affect the result.

    Adds ``removed``, the sorted maximal removed byte ranges (``start``, ``stop``), ``kept_bytes``
    and ``kept_text``, in which partially removed characters are replaced with U+FFFD.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text"))
    texts = texts.where(length("text") >= min_bytes).select("key.*", "text")
    with scratch_tables(docs.sparkSession, "suffixes") as materialize_fn:
        spans = materialize(
            _find_repeated_spans(texts, min_bytes, block_bytes, materialize_fn),
            "repeats",
        )
    return (
        left_join_results(docs, document_key(), spans)
        .withColumn("removed", coalesce("removed", array()))
        .withColumn(
            "kept_bytes",
            bind_once(text_bytes(), partial(_remove_spans, col("removed"))),
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


def _find_repeated_spans(
    texts: DataFrame, depth: int, block_bytes: int, materialize_fn: MaterializeFn
) -> DataFrame:
    minimizer_len = -(-depth // 4)
    candidate_runs = runs = materialize_fn(
        _find_candidate_runs(texts, depth, minimizer_len)
    )
    sortable_runs = []
    while minimizer_len < depth:
        bucket_sizes = runs.groupBy("bucket").agg(
            F.sum(runs.stop - runs.start + depth).alias("bytes")
        )
        skewed_buckets = materialize_fn(
            bucket_sizes.where(col("bytes") > block_bytes).select("bucket")
        )
        if not (num_skewed := skewed_buckets.count()):
            break
        skewed_buckets = broadcast_if_small(skewed_buckets, 32 * num_skewed)
        sortable_runs.append(lookup_join(runs, skewed_buckets, "bucket", "left_anti"))
        skewed_runs = _deduplicate_runs(
            lookup_join(runs, skewed_buckets, "bucket", "left_semi")
        )
        minimizer_len = depth - (depth - minimizer_len) // _NARROWING_FACTOR
        runs = materialize_fn(
            _deduplicate_runs(
                _split_into_bucketed_runs(
                    skewed_runs, _iter_full_passages, _RUN_SCHEMA, depth, minimizer_len
                )
            )
        )

    bucketed_runs = _deduplicate_runs(
        union_all([*sortable_runs, runs]).repartition("bucket")
    )
    unique_ranges = bucketed_runs.sortWithinPartitions("bucket").mapInArrow(
        partial(_find_unique_suffixes, depth=depth, block_bytes=block_bytes),
        from_arrow_schema(_RANGE_SCHEMA),
    )
    ranges = union_all(
        df.select(
            *DOCUMENT_KEY_FIELDS,
            array("start", "stop").alias("edges"),
            lit(kind).alias("kind"),
        )
        for kind, df in (("contested", candidate_runs), ("unique", unique_ranges))
    )
    edges = sort_array(flatten(collect_set(struct("kind", "edges"))["edges"]))
    spans = bind_once(edges, partial(_merge_covered_spans, depth))
    return ranges.groupBy(struct(*DOCUMENT_KEY_FIELDS).alias("key")).agg(
        spans.alias("removed")
    )


def _find_candidate_runs(texts: DataFrame, depth: int, minimizer_len: int) -> DataFrame:
    """Return the runs, with their text, of all buckets that may contain duplicate prefixes."""
    run_metadata = _split_into_bucketed_runs(
        texts.withColumn("start", lit(0)),
        _iter_full_passages,
        _RUN_METADATA_SCHEMA,
        depth,
        minimizer_len,
    )
    is_resolved = (count("*") == 1) & ~bool_or("recurs")
    resolved_ranges = (
        run_metadata.groupBy("bucket")
        .agg(
            is_resolved.alias("settled"),
            *(F.first(name).alias(name) for name in _RANGE_SCHEMA.names),
        )
        .where("settled")
        .groupBy(*DOCUMENT_KEY_FIELDS)
        .agg(sort_array(flatten(collect_list(array("start", "stop")))).alias("settled"))
    )
    annotated_texts = texts.join(
        resolved_ranges, list(DOCUMENT_KEY_FIELDS), "left"
    ).withColumn("copies", lit(1))
    return _split_into_bucketed_runs(
        annotated_texts, _iter_unresolved_passages, _RUN_SCHEMA, depth, minimizer_len
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Return one row per distinct run. Its location is only used if it has no duplicates."""
    location_cols = (F.first(name).alias(name) for name in _RANGE_SCHEMA.names)
    return runs.groupBy("bucket", "text").agg(
        F.sum("copies").alias("copies"), *location_cols
    )


def _split_into_bucketed_runs(
    df: DataFrame,
    iter_passages: Callable[[pa.RecordBatch, int], Iterable[Passage]],
    schema: pa.Schema,
    depth: int,
    minimizer_len: int,
) -> DataFrame:
    """Split passages of ``df`` into runs, which inherit their row's document key and ``copies``."""
    inherited_cols = [
        name for name in (*DOCUMENT_KEY_FIELDS, "copies") if name in schema.names
    ]

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for runs in split_into_runs(
                iter_passages(batch, depth), depth, minimizer_len
            ):
                columns = vars(runs) | {
                    name: batch[name].take(runs.row) for name in inherited_cols
                }
                yield pa.record_batch(
                    [columns[name] for name in schema.names], schema=schema
                )

    return df.mapInArrow(split_batches, from_arrow_schema(schema))


def _iter_full_passages(batch: pa.RecordBatch, depth: int) -> Iterator[Passage]:
    for row, (start, text) in enumerate(
        zip(batch["start"], batch["text"], strict=True)
    ):
        yield Passage(row, start.as_py(), text.as_py())


def _iter_unresolved_passages(batch: pa.RecordBatch, depth: int) -> Iterator[Passage]:
    for row, (resolved, value) in enumerate(
        zip(batch["settled"], batch["text"], strict=True)
    ):
        text = value.as_py()
        resolved_edges = (
            resolved.values.to_numpy().tolist() if resolved.is_valid else []
        )
        edges = [0, *resolved_edges, len(text) - depth + 1]
        for start, stop in zip(edges[::2], edges[1::2], strict=True):
            if start < stop:
                yield Passage(row, start, text[start : stop + depth - 1])


def _find_unique_suffixes(batches: Batches, depth: int, block_bytes: int) -> Batches:
    """Yield ranges of suffixes with a unique ``depth``-byte prefix, given runs sorted by bucket."""
    slices = (
        batch.slice(offset, 1024)
        for batch in batches
        for offset in range(0, len(batch), 1024)
    )
    runs = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
    buckets = (
        list(bucket_runs) for _, bucket_runs in groupby(runs, itemgetter("bucket"))
    )
    for block in chunk_by_size(
        buckets, lambda bucket: sum(len(run["text"]) for run in bucket), block_bytes
    ):
        yield _find_unique_suffixes_in_block(list(chain.from_iterable(block)), depth)


def _find_unique_suffixes_in_block(runs: list[dict], depth: int) -> pa.RecordBatch:
    def get_column(name: str) -> np.ndarray:
        return np.array([run[name] for run in runs])

    suffix_counts = get_column("stop") - get_column("start")
    offsets = np.cumsum(suffix_counts + depth - 1) - (suffix_counts + depth - 1)
    suffix_array, is_group_start = sort_suffixes(
        b"".join(run["text"] for run in runs),
        np.repeat(offsets, suffix_counts) + concat_aranges(suffix_counts),
        np.repeat(np.cumsum(changes(get_column("bucket"))), suffix_counts),
        depth,
    )
    unique_positions = np.sort(suffix_array[is_singleton_group(is_group_start)])
    run_indices = np.searchsorted(offsets, unique_positions, "right") - 1
    first_indices = np.flatnonzero(
        changes(unique_positions - np.arange(len(unique_positions)))
        | changes(run_indices)
    )
    run_indices = run_indices[first_indices]
    starts = (
        unique_positions[first_indices] + (get_column("start") - offsets)[run_indices]
    )
    stops = starts + np.diff(first_indices, append=len(unique_positions))
    columns = [
        *(get_column(name)[run_indices] for name in DOCUMENT_KEY_FIELDS),
        starts,
        stops,
    ]
    return pa.record_batch(columns, schema=_RANGE_SCHEMA).filter(
        get_column("copies")[run_indices] == 1
    )


def _merge_covered_spans(depth: int, edges: Column) -> Column:
    """Return the merged byte ranges covered by candidate suffixes that are not unique.

    Unique ranges are nested inside candidate ranges, so their sorted ``edges`` alternately open and
    close a range of repeated suffixes.
    """
    byte_ranges = transform(
        sequence(lit(0), size(edges) - 2, lit(2)),
        lambda i: struct(
            edges[i].alias("start"), (edges[i + 1] + depth - 1).alias("stop")
        ),
    )

    def merge_overlapping(spans: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            has_gap = get(spans, i)["stop"] < get(spans, i + 1)["start"]
            return coalesce(has_gap, lit(True))

        first_spans = F.filter(spans, lambda _, i: has_gap_after(i - 1))
        last_spans = F.filter(spans, lambda _, i: has_gap_after(i))
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("stop", last["stop"]),
        )

    return bind_once(
        F.filter(byte_ranges, lambda span: span["stop"] - span["start"] >= depth),
        merge_overlapping,
    )


def _remove_spans(spans: Column, data: Column) -> Column:
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(length(data)))
    # Only strings can be concatenated in one step; the round-trip cast preserves every byte.
    segments = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return concat_ws("", segments).cast("binary")
