"""Skew-tolerant joins for adaptive query execution (AQE), and helpers that replace joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from depotwise.storage import materialize

BROADCAST_BYTES = 16 << 20

# Maximum number of join matches that a single task produces for one row.
FANOUT = 256

_JOIN_PATH_COL = "_route"
_SALT_COL = "_slice"
_MAX_CHUNK_SIZE = 100_000


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``rows.join(lookup, on, how)`` in a way that lets AQE split hot keys in ``rows``.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and the
    next operator does not rely on the join's partitioning. A lookup that was just aggregated by
    the join key violates the first condition, and a downstream aggregation by that key violates
    the second. Adding the key's hash to the join keys gives the join its own partitioning, which
    satisfies both. Spark still decides whether ``lookup`` is small enough to broadcast instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    schema = rows.schema.toNullable()
    key_hash = xxhash64(*(col(key).try_cast(schema[key].dataType) for key in keys))
    hashed_df = rows.withColumn(_JOIN_PATH_COL, key_hash)
    return hashed_df.join(
        lookup.withColumn(_JOIN_PATH_COL, key_hash), [_JOIN_PATH_COL, *keys], how
    ).drop(_JOIN_PATH_COL)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join, salting keys that may have many rows on both sides. ``right`` is read twice.

    Spark detects skew from a join's input size, which can be small even when the output explodes.
    A key with more than :data:`FANOUT` rows on the right is therefore salted into buckets of about
    that size, and each bucket is joined to all of the key's left rows in a separate task.
    """
    keys, num_salts = list(keys), col(_SALT_COL)
    hot_keys_df = (
        right.groupBy(keys)
        .agg(ceil(count("*") / FANOUT).alias(_SALT_COL))
        .filter(num_salts > 1)
    )
    if hot_keys_df.isEmpty():
        return lookup_join(left, right, keys)
    hot_keys_df = materialize(hot_keys_df, "crowded")
    salted_dfs = (
        left.join(hot_keys_df, keys).withColumn(
            _SALT_COL, explode(sequence(lit(0), num_salts - 1))
        ),
        right.join(hot_keys_df, keys).withColumn(
            _SALT_COL, pmod(xxhash64(*right.columns), num_salts)
        ),
    )
    num_partitions = left.sparkSession.sparkContext.defaultParallelism
    salted_left_df, salted_right_df = (
        df.repartition(num_partitions, *keys, _SALT_COL) for df in salted_dfs
    )
    salted_join_df = salted_left_df.join(
        salted_right_df.hint("merge"), [*keys, _SALT_COL]
    ).drop(_SALT_COL)
    return lookup_join(
        left, right.join(hot_keys_df, keys, "left_anti"), keys
    ).unionByName(salted_join_df)


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if their measured size is within :data:`BROADCAST_BYTES`."""
    return broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def semi_join(rows: DataFrame, include_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``include_df``."""
    return lookup_join(rows, include_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, exclude_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key does not exist in ``exclude_df``. Rows with a null key are kept."""
    return lookup_join(rows, exclude_df.select(*keys).distinct(), keys, "left_anti")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Drop redelivered rows (exact duplicates), shuffling only the rows with a repeated ``key``."""
    counts_df = count_duplicates(rows.select(key), "deliveries")
    # Materialize the duplicate keys so Spark knows their size and can decide whether to broadcast.
    duplicate_keys_df = materialize(
        counts_df.filter(col("deliveries") > 1).select(key), "repeated"
    )
    return rows.join(duplicate_keys_df, key, "left_anti").union(
        rows.join(duplicate_keys_df, key, "left_semi").distinct()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def count_duplicates(rows: DataFrame, name: str) -> DataFrame:
    """Return each distinct row with its occurrence count in column ``name``.

    Joining the result and weighting by the count gives the same sums as the plain join without
    generating every pair of duplicates.
    """
    return rows.groupBy(*rows.columns).agg(count("*").alias(name))


def explode_with_index(
    rows: DataFrame, count_col: str, most: int | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based index.

    Counts must be positive. Very large counts are split into chunks that are exploded in parallel.
    This requires a shuffle, unless ``most``, an upper bound on the counts, fits in a single chunk.
    """
    end_index = col(count_col)
    if most is None or most > _MAX_CHUNK_SIZE:
        chunk_ends = explode(sequence(end_index, lit(1), lit(-_MAX_CHUNK_SIZE)))
        num_partitions = rows.sparkSession.sparkContext.defaultParallelism
        rows = rows.withColumn(count_col, chunk_ends).repartition(num_partitions)
    start_index = greatest(end_index - _MAX_CHUNK_SIZE + 1, lit(1))
    return rows.withColumn(count_col, explode(sequence(start_index, end_index)))


def replicate_rows(
    rows: DataFrame, count_col: str, most: int | None = None
) -> DataFrame:
    """Invert :func:`count_duplicates`. See :func:`explode_with_index` for ``most``."""
    return explode_with_index(rows, count_col, most).drop(count_col)
