"""A merge-on-read table with one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence, Set
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from depotwise.operators.joins import semi_join
from depotwise.sinks.commits import read_commit_metadata
from depotwise.sinks.table import StoredTable
from depotwise.storage import Folder, scratch_table

CombineFn = Callable[[DataFrame], DataFrame]
BucketIds = Set[int | None]


class BucketedTable(StoredTable):
    """A stored table hash-partitioned on ``bucket_cols``; unpartitioned if it has one bucket."""

    def __init__(
        self,
        location: Folder,
        schema: StructType,
        bucket_cols: Sequence[str],
        num_buckets: int,
    ) -> None:
        super().__init__(location, schema)
        self.by, self.count = bucket_cols, num_buckets

    def part(self) -> Column | None:
        if self.count == 1:
            return None
        key_cols = (col(name).cast(self.schema[name].dataType) for name in self.by)
        return pmod(xxhash64(*key_cols), lit(self.count))


class KeyedTable:
    """A stored table in which ``combine`` reduces the rows of each key to a single row.

    The table is hash-bucketed on ``bucket_cols``, which are all or part of the key. A merge appends
    its changes, and reads combine them with the existing rows. Once a bucket has ``rewrite_every``
    data folders, the next merge that touches it compacts it. The bucket count grows when buckets
    exceed ``bucket_rows``, so the cost of a small batch does not depend on the table size.

    ``combine`` must give the same result however its input is batched, as sum and max do.
    """

    def __init__(
        self,
        location: Folder,
        schema: str,
        bucket_cols: Sequence[str],
        combine: CombineFn,
        rewrite_every: int = 16,
        bucket_rows: int = 4_000_000,
    ) -> None:
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self.by = bucket_cols
        self.combine = combine
        self.rewrite_every = rewrite_every
        self.bucket_rows = bucket_rows

    @property
    def notes(self) -> dict[str, Any]:
        return read_commit_metadata(self.location)

    @property
    def stored(self) -> BucketedTable:
        return BucketedTable(
            self.location, self.schema, self.by, self.notes.get("buckets", 1)
        )

    def read(self) -> DataFrame:
        return self.combine(self.stored.read())

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Return rows matching ``keys_df`` on the bucket columns, scanning only their buckets."""
        df = self.stored.read_parts(self.buckets_of(keys_df))
        return self.combine(semi_join(df, keys_df, *self.by))

    def buckets_of(self, df: DataFrame) -> BucketIds:
        if (bucket_expr := self.stored.part()) is None:
            return {None}
        return {row[0] for row in df.select(bucket_expr).distinct().collect()}

    def reset(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._grow_after(self.stored.replace(df, **metadata))

    def merge(
        self, changes_df: DataFrame, replacing: BucketIds = frozenset(), **metadata: Any
    ) -> None:
        """Atomically truncate the buckets in ``replacing`` and merge ``changes_df``."""
        table = self.stored
        to_compact = {
            bucket
            for bucket, num_folders in table.parts().items()
            if num_folders >= self.rewrite_every
        }
        if to_compact or replacing:
            # Readers have had time to finish with the folders that earlier merges superseded.
            table.prune()
        if to_compact <= replacing:
            self._grow_after(
                table.replace_parts(replacing, self.combine(changes_df), **metadata)
            )
            return
        with scratch_table(changes_df, "changes") as materialized_df:
            to_compact = (to_compact - replacing) & self.buckets_of(materialized_df)
            merged_df = self.combine(
                table.read_parts(to_compact).unionByName(materialized_df)
            )
            self._grow_after(
                table.replace_parts(to_compact | replacing, merged_df, **metadata)
            )

    def _grow_after(self, rows_written: int) -> None:
        """After a large write, rebucket to half of ``bucket_rows`` if the buckets are too large."""
        if rows_written <= self.bucket_rows:
            return
        table = self.stored
        num_buckets = 2 * table.read().count() // self.bucket_rows
        if num_buckets >= 2 * table.count:
            rebucketed_table = BucketedTable(
                self.location, self.schema, self.by, num_buckets
            )
            rebucketed_table.replace(self.read(), buckets=num_buckets)


def keep_latest_by_key(
    keys: Sequence[str], order_by: Sequence[str], then_least: str | None = None
) -> CombineFn:
    """Return a combine function that keeps each key's latest row by ``order_by``.

    Nulls sort as earliest. If ``then_least`` is given, ties are broken by that column's smallest
    value, with nulls last.
    """

    def deduplicate_by_max(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
        latest_df = df.groupBy(*keys).agg(
            F.max(struct(*order_by, *value_cols)).alias("_last")
        )
        return latest_df.select(*keys, "_last.*").select(*df.columns)

    def deduplicate_by_row_number(df: DataFrame) -> DataFrame:
        # A single max cannot mix ascending and descending order on strings. The window is just as
        # safe against skew, since Spark keeps only each task's top row per key before the shuffle.
        sort_cols = [*map(desc_nulls_last, order_by), asc_nulls_last(then_least)]
        row_num = row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
        return (
            df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")
        )

    return deduplicate_by_row_number if then_least else deduplicate_by_max
