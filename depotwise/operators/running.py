"""Skew-resistant running aggregates that spread a key's ordered rows across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from depotwise.storage import materialize

_RANGE_BUCKET_COL = "_slice"
_GLOBAL_KEY_COL = "_whole"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding or following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        # Reverse the sort order to look ahead, as Spark recomputes a shrinking frame for every row.
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column) -> RunningAggregate:
    """Maximum over preceding rows. Acts as ``lag`` for a struct starting with the order columns."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Minimum over following rows. Acts as ``lead`` for a struct starting with the order columns."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    """Sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def count_before() -> RunningAggregate:
    """Count of preceding rows."""
    return sum_before(lit(1))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by ``order_cols``, per non-null key or globally without keys.

    A window partitioned by the key would sort a hot key in a single task. Instead, the rows are
    range-partitioned into evenly sized buckets by key and order, and the window runs per bucket.
    Keys that span a bucket boundary are then combined with the partial aggregates from their other
    buckets. There is at most one such key per boundary, so both broadcasts are bounded by the
    number of shuffle partitions.
    """
    if not keys:
        keyed_df = rows.withColumn(_GLOBAL_KEY_COL, lit(0))
        return with_running_aggregates(
            keyed_df, [_GLOBAL_KEY_COL], order_cols, **aggregates
        ).drop(_GLOBAL_KEY_COL)

    # Every job resamples the range bounds, so materialize the buckets to keep reads consistent.
    partitioned_df = rows.repartitionByRange(*keys, *order_cols).withColumn(
        _RANGE_BUCKET_COL, spark_partition_id()
    )
    bucketed_df = materialize(partitioned_df, "slices")
    partition_cols = [*keys, _RANGE_BUCKET_COL]

    boundary_keys_df = (
        bucketed_df.groupBy(_RANGE_BUCKET_COL)
        .agg(F.max(struct(*keys)).alias("key"))
        .select("key.*")
    )
    bucket_totals_df = (
        bucketed_df.join(broadcast(boundary_keys_df), list(keys), "left_semi")
        .groupBy(*partition_cols)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    carryover_df = bucket_totals_df.select(
        *partition_cols,
        *(
            spec.over(col(name), keys, [_RANGE_BUCKET_COL]).alias(f"_carried_{name}")
            for name, spec in aggregates.items()
        ),
    )
    result_cols = (
        spec.combine(
            spec.over(spec.value, partition_cols, order_cols), col(f"_carried_{name}")
        ).alias(name)
        for name, spec in aggregates.items()
    )
    passthrough_cols = (name for name in rows.columns if name not in aggregates)
    return bucketed_df.join(broadcast(carryover_df), partition_cols, "left").select(
        *passthrough_cols, *result_cols
    )
