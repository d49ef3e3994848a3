"""Replicate tables and query results via staged CSV, with control totals for reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    conv,
    count,
    count_if,
    inline,
    lit,
    md5,
    struct,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    StructField,
    TimestampNTZType,
)

from depotwise.functions.dates import seconds_between, timestamp_ntz_literal
from depotwise.functions.identifiers import quoted_col
from depotwise.functions.numbers import is_finite
from depotwise.operators.joins import union_all
from depotwise.sinks.csv_stage import CsvStage
from depotwise.sinks.table import StoredTable
from depotwise.sources.tables import Source, open_tables
from depotwise.storage import Folder, create_scratch_folder


def replicate(
    sources: Mapping[str, DataFrame],
    target_dir: Folder,
    work_dir: Folder,
    max_workers: int = 4,
    compressed: bool = False,
) -> dict[str, StoredTable]:
    """Create or overwrite one table per named source under ``target_dir``.

    If a load fails, the table keeps its existing rows and the staged files remain under
    ``work_dir``. Uncompressed CSV is many times larger than the stored table, so set
    ``compressed`` for large sources.
    """

    def copy_table(name: str) -> StoredTable:
        stage = CsvStage(work_dir / name, compressed=compressed)
        staged = stage.write(sources[name])
        table = StoredTable(target_dir / name, staged.schema)
        table.create_if_absent()
        table.replace(staged.read())
        stage.clear()
        return table

    with ThreadPoolExecutor(max_workers) as pool:
        return dict(zip(sources, pool.map(copy_table, sources), strict=True))


def compute_control_totals(tables: Mapping[str, StoredTable]) -> DataFrame:
    """Compute ``row_count``, ``null_values`` and an order-independent total per table and column.

    The total is ``checksum``, the sum of the first four bytes of each value's MD5 hash.
    Floating-point values have no canonical string form, so those columns use ``double_total``
    instead, the sum of their finite absolute values.
    """
    return union_all(
        table.read()
        .agg(array(*map(_column_control_totals, table.schema)).alias("columns"))
        .select(lit(name).alias("table_name"), inline("columns"))
        for name, table in tables.items()
    )


def source_replication(spark: SparkSession, source: Source) -> DataFrame:
    """Replicate all source tables and a serial number extract twice; return the control totals."""
    tables = open_tables(spark, source)
    work_dir = create_scratch_folder(spark, "source_replication")
    sources = {**tables, "serials": tables["defect_line"].select("sn")}
    for _ in range(2):
        replicas = replicate(
            sources, work_dir / "tables", work_dir / "stages", compressed=True
        )
    return compute_control_totals(replicas)


def _column_control_totals(column: StructField) -> Column:
    value = quoted_col(column.name)
    checksum = lit(None)
    double_total = lit(None)
    if isinstance(column.dataType, DoubleType | FloatType):
        double_total = zeroifnull(F.sum(when(is_finite(value), F.abs(value))))
    else:
        hash_prefix = substring(md5(_serialize_for_checksum(column)), 1, 8)
        checksum = zeroifnull(
            F.sum(conv(hash_prefix, 16, 10).cast("bigint").cast("decimal(28,0)"))
        )
    return struct(
        lit(column.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_values"),
        checksum.cast("decimal(38,0)").alias("checksum"),
        double_total.cast("double").alias("double_total"),
    )


def _serialize_for_checksum(column: StructField) -> Column:
    """Cast a column to string for hashing, leaving binary columns unchanged.

    NTZ timestamps are first converted to wall-clock microseconds since 1970-01-01.
    """
    value = quoted_col(column.name)
    if column.dataType == BinaryType():
        return value
    if column.dataType == TimestampNTZType():
        value = (
            seconds_between(timestamp_ntz_literal(date(1970, 1, 1)), value) * 1_000_000
        ).cast("bigint")
    return value.cast("string")
