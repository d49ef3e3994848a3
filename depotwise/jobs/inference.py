"""Load landed CSV files using schema inference."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from depotwise.functions.identifiers import quoted_col
from depotwise.functions.typed_text import parse_as
from depotwise.operators.joins import union_all
from depotwise.sinks.quarantine import quarantine_rows
from depotwise.sinks.table import StoredTable
from depotwise.sources.landed_csv import (
    CSV_FEEDS,
    get_feed_files,
    get_field_by_name,
    validate_each_feed,
    refused_files,
    get_valid_files,
    split_lines,
    split_records,
)
from depotwise.sources.tables import Source, open_tables
from depotwise.storage import Folder, create_scratch_folder

# Candidate column types in order of preference, with string as the fallback.
_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}

_SUMMARY_SCHEMA = "feed string, column_name string, inferred_type string, loaded_rows bigint, null_values bigint"


@dataclass(frozen=True)
class InferredTable:
    """A feed's stored table and the inferred type of each header name, in column order."""

    feed: str
    table: StoredTable
    types: dict[str, str]

    def summary(self) -> DataFrame:
        """Return each column's inferred type with its row and null counts in the stored table."""
        columns = zip(self.types.items(), self.table.schema.names, strict=True)
        column_stats = (
            struct(
                lit(self.feed).alias("feed"),
                lit(name).alias("column_name"),
                lit(type_name).alias("inferred_type"),
                count("*").alias("loaded_rows"),
                count_if(quoted_col(stored_name).isNull()).alias("null_values"),
            )
            for (name, type_name), stored_name in columns
        )
        return (
            self.table.read()
            .agg(array(*column_stats).alias("columns"))
            .select(inline("columns"))
        )


def infer_types(files_df: DataFrame, max_columns: int) -> dict[str, dict[str, str]]:
    """Infer column types from valid files, keyed by feed and header name.

    Each column gets the first candidate type that can parse all of its non-null values.
    """
    value = col("value")
    type_checks = {
        "bigint": parse_as(value, LongType()).isNotNull() & ~value.contains("."),
        "double": parse_as(value, DoubleType()).isNotNull(),
        "timestamp": parse_as(value, TimestampNTZType()).isNotNull(),
    }
    candidates = (
        when(bool_and(when(value.isNotNull(), check)), type_name)
        for type_name, check in type_checks.items()
    )
    inferred_type = coalesce(*candidates, lit("string"))
    # Keep the header row with a null value so columns are detected even in header-only files.
    columns = (
        split_lines(files_df)
        .select("*", posexplode("header").alias("position", "name"))
        .withColumn("value", when(col("record_no") > 0, get("fields", "position")))
        .groupBy("feed", "name")
        .agg(F.min("position").alias("position"), inferred_type.alias("kind"))
        .orderBy("position", "name")
        .take(max_columns + 1)
    )
    if len(columns) > max_columns:
        raise ValueError(
            f"over {max_columns} column names: do these files have headers?"
        )
    types_by_feed: dict[str, dict[str, str]] = {}
    for column in columns:
        types_by_feed.setdefault(column.feed, {})[column.name] = column.kind
    return types_by_feed


def load_inferred(
    files_df: DataFrame, warehouse_dir: Folder, max_columns: int = 10_000
) -> dict[str, InferredTable]:
    """Load valid files into one table per feed under ``warehouse_dir``, inferring each schema.

    Column names come from the data and are collected to the driver, so the load fails if there
    are more than ``max_columns``.
    """
    tables_by_feed = {}
    for feed, column_types in infer_types(files_df, max_columns).items():
        typed_columns = (
            parse_as(get_field_by_name(name), _SPARK_TYPES[type_name])
            for name, type_name in column_types.items()
        )
        records_df = split_records(files_df.filter(col("feed") == feed))
        typed_df = records_df.select(*typed_columns).toDF(
            *_sanitize_column_names(column_types)
        )
        table = StoredTable(warehouse_dir / feed, typed_df.schema)
        table.replace(typed_df)
        tables_by_feed[feed] = InferredTable(feed, table, column_types)
    return tables_by_feed


def load_inferred_types(spark: SparkSession, source: Source) -> DataFrame:
    """Load each landed feed and return its inferred column types with row and null counts."""
    work_dir = create_scratch_folder(spark, "load_inferred_types")
    files_df = get_feed_files(open_tables(spark, source)["landed_object"], *CSV_FEEDS)
    rejected_df = quarantine_rows(
        validate_each_feed(files_df, refused_files), work_dir / "quarantine"
    )
    tables_by_feed = load_inferred(
        get_valid_files(files_df, rejected_df), work_dir / "tables"
    )
    if not tables_by_feed:
        return spark.createDataFrame([], _SUMMARY_SCHEMA)
    return union_all(table.summary() for table in tables_by_feed.values())


def _sanitize_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to make header names non-empty and case-insensitively unique."""
    sanitized, seen = [], {""}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        sanitized.append(name)
    return sanitized
