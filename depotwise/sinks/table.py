"""A Parquet table with atomic append, full refresh and period replacement."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, regexp_extract
from pyspark.sql.types import StructType

from depotwise.functions.identifiers import quoted_col
from depotwise.periods import Period, to_filter_condition
from depotwise.sinks.commits import (
    Commit,
    write_commit,
    draft_folder,
    get_latest_commit,
    list_unreferenced_folders,
)
from depotwise.storage import Folder

_PARTITION_COL = "stored_part"


class StoredTable:
    """A table at ``location``. Input columns are matched by name and cast to the table's types.

    If ``schema`` is omitted, the table must exist and its stored schema is used. If ``monthly_by``
    names a date or timestamp column, the table is partitioned by month, so reading or replacing a
    :class:`Period` touches only the relevant partitions. Partitioning is fixed at creation.

    Write methods return the input row count. Their extra keyword arguments are committed atomically
    with the rows as metadata (:attr:`notes`), which lets a job checkpoint its exact progress.
    """

    def __init__(
        self,
        location: Folder,
        schema: StructType | str | None = None,
        monthly_by: str | None = None,
    ) -> None:
        self.location = location
        metadata = self.notes
        if schema is None:
            if not self.exists():
                raise FileNotFoundError(f"there is no table at {location.uri}")
            schema = StructType.fromJson(metadata["schema"])
        elif isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        self.schema = schema.toNullable()
        self.monthly_by = metadata.get("monthly_by", monthly_by)

    @property
    def name(self) -> str:
        return self.location.uri

    @property
    def notes(self) -> dict[str, Any]:
        return get_latest_commit(self.location).notes

    def exists(self) -> bool:
        return get_latest_commit(self.location).number > 0

    def create_if_absent(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        base_commit = self._base()
        if not base_commit.number:
            self._commit(base_commit, [])
        return not base_commit.number

    def read(self, period: Period | None = None) -> DataFrame:
        """Return a snapshot, optionally filtered to ``period``. Later writes do not affect it."""
        folders = self._base().folders
        if period is None:
            return self._scan(folders)
        covered_folders, candidate_folders = self._by_month(folders, period)
        return self._scan(covered_folders + candidate_folders).filter(
            to_filter_condition(period)
        )

    def append(
        self, rows: DataFrame, files: DataFrame | None = None, **metadata: Any
    ) -> int:
        """Append ``rows`` and record their source ``files`` in :meth:`loaded_files`, atomically."""
        base_commit = self._base()
        folders, rows_written = self._write(rows)
        if files is not None:
            ledger_folder = self.location.new_child("files")
            files.select("object_id").write.mode("append").parquet(ledger_folder.uri)
            metadata["ledger"] = [
                *base_commit.notes.get("ledger", []),
                ledger_folder.name,
            ]
        self._commit(base_commit, base_commit.folders + folders, **metadata)
        return rows_written

    def loaded_files(self) -> DataFrame:
        """Return the ``object_id`` of every file whose rows were appended."""
        ledger_uris = (
            (self.location / name).uri for name in self.notes.get("ledger", [])
        )
        return self.location.spark.read.schema("object_id string").parquet(*ledger_uris)

    def replace(
        self, rows: DataFrame, allow_empty: bool = True, **metadata: Any
    ) -> int:
        """Overwrite the table. Empty input leaves it unchanged if ``allow_empty`` is false."""
        base_commit = self._base()
        folders, rows_written = self._write(rows)
        if rows_written or allow_empty:
            self._commit(base_commit, folders, **metadata)
        return rows_written

    def replace_where(
        self, condition: Period | Column | str, rows: DataFrame, **metadata: Any
    ) -> int:
        """Atomically delete the rows matching ``condition`` and insert ``rows``.

        Partitions fully covered by a period are dropped without being read; any other condition
        scans all folders. A new row that does not match the condition fails the load, because a
        rerun would duplicate it.
        """
        predicate = coalesce(to_filter_condition(condition), lit(False))
        base_commit = self._base()
        new_folders, rows_written = self._write(rows, period=predicate)
        covered_folders, candidate_folders = self._by_month(
            base_commit.folders, condition
        )
        matched_folders = self._folders_with(
            candidate_folders, to_filter_condition(condition)
        )
        rewritten_folders = (
            self._write(self._scan(matched_folders).filter(~predicate))[0]
            if matched_folders
            else []
        )
        replaced_folders = {*covered_folders, *matched_folders}
        unchanged_folders = [
            folder for folder in base_commit.folders if folder not in replaced_folders
        ]
        self._commit(
            base_commit, unchanged_folders + rewritten_folders + new_folders, **metadata
        )
        return rows_written

    def parts(self) -> Counter[int | None]:
        """Return the number of data folders in each partition."""
        return Counter(map(_parse_partition_id, self._base().folders))

    def read_parts(self, partition_ids: Collection[int | None]) -> DataFrame:
        return self._scan(
            [
                folder
                for folder in self._base().folders
                if _parse_partition_id(folder) in partition_ids
            ]
        )

    def replace_parts(
        self, partition_ids: Collection[int | None], rows: DataFrame, **metadata: Any
    ) -> int:
        """Atomically drop the given partitions and insert ``rows``, which may be in any partition."""
        base_commit = self._base()
        new_folders, rows_written = self._write(rows)
        unchanged_folders = [
            folder
            for folder in base_commit.folders
            if _parse_partition_id(folder) not in partition_ids
        ]
        self._commit(base_commit, unchanged_folders + new_folders, **metadata)
        return rows_written

    def prune(self) -> None:
        """Delete old versions written by this process. Their readers must have finished."""
        for folder in list_unreferenced_folders(self.location):
            folder.discard()

    def part(self) -> Column | None:
        """Return the partition ID expression, or ``None`` if the table is unpartitioned."""
        if not self.monthly_by:
            return None
        date_col = quoted_col(self.monthly_by).cast("date")
        return F.year(date_col) * 100 + F.month(date_col)

    def _base(self) -> Commit:
        base_commit = get_latest_commit(self.location)
        if base_commit.number:
            stored_schema = StructType.fromJson(
                base_commit.notes["schema"]
            ).simpleString()
            if stored_schema != self.schema.simpleString():
                raise ValueError(
                    f"{self.name} holds {stored_schema}, not {self.schema.simpleString()}"
                )
        return base_commit

    def _commit(self, base_commit: Commit, folders: list[str], **metadata: Any) -> None:
        table_metadata = {
            "schema": self.schema.jsonValue(),
            "monthly_by": self.monthly_by,
        }
        write_commit(self.location, base_commit, folders, **table_metadata, **metadata)

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.location.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.location.uri}/{folder}" for folder in folders))

    def _write(
        self, rows: DataFrame, period: Column | None = None
    ) -> tuple[list[str], int]:
        """Write ``rows`` without committing them; return the new folders and the row count."""
        rows = rows.select(
            *(quoted_col(c.name).cast(c.dataType).alias(c.name) for c in self.schema)
        )
        partition_cols = (
            [] if (partition_expr := self.part()) is None else [_PARTITION_COL]
        )
        if partition_cols:
            # Rebalance so that small partitions get one file and large ones get several.
            rows = rows.withColumn(_PARTITION_COL, partition_expr).hint(
                "rebalance", _PARTITION_COL
            )
        observation = Observation()
        out_of_period_count = count_if(lit(False) if period is None else ~period)
        observed_df = rows.observe(
            observation, count("*").alias("rows"), out_of_period_count.alias("strays")
        )
        with draft_folder(self.location) as folder:
            observed_df.write.mode("append").partitionBy(*partition_cols).parquet(
                folder.uri
            )
            if observation.get["strays"]:
                raise ValueError(
                    f"a new row of {self.name} lies outside the period it replaces"
                )
        rows_written = observation.get["rows"]
        if not rows_written:
            folder.discard()
            return [], 0
        if partition_cols:
            return [
                f"{folder.name}/{name}" for name in folder.names(f"{_PARTITION_COL}=*")
            ], rows_written
        return [folder.name], rows_written

    def _by_month(
        self, folders: list[str], period: object
    ) -> tuple[list[str], list[str]]:
        """Prune partitions by name: return folders that ``period`` covers and those it may overlap."""
        if not (isinstance(period, Period) and period.column == self.monthly_by):
            return [], folders

        def month_matches(
            predicate: Callable[[datetime, datetime], bool], folder: str, default: bool
        ) -> bool:
            if _PARTITION_COL not in folder:
                return default
            if (partition_id := _parse_partition_id(folder)) is None:
                return period.or_null
            year, month = divmod(partition_id, 100)
            if not datetime.min.year <= year < datetime.max.year:
                return default
            return predicate(
                datetime(year, month, 1),
                datetime(year + month // 12, month % 12 + 1, 1),
            )

        covered_folders = [
            folder for folder in folders if month_matches(period.covers, folder, False)
        ]
        overlapping_folders = [
            folder for folder in folders if month_matches(period.overlaps, folder, True)
        ]
        return covered_folders, sorted(set(overlapping_folders) - set(covered_folders))

    def _folders_with(self, folders: list[str], condition: Column) -> list[str]:
        """Return the folders containing a matching row. Only names are collected to the driver."""
        if not folders:
            return []
        folder_pattern = r"/(data-\w+(?:/\w+=[^/]+)?)/[^/]+$"
        matched_df = self._scan(folders).filter(condition)
        folders_df = matched_df.select(
            regexp_extract("_metadata.file_path", folder_pattern, 1)
        )
        return [row[0] for row in folders_df.distinct().collect()]


def _parse_partition_id(folder: str) -> int | None:
    """Return a folder's partition ID, or ``None`` for a null partition or unpartitioned table."""
    value = folder.partition("=")[2]
    return int(value) if value.removeprefix("-").isdigit() else None
