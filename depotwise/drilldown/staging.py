"""Drill-down datasets for staging tables as CSV and loading landed CSV files into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from depotwise.drilldown.dimension import all_divisions
from depotwise.functions.typed_text import parse_integral
from depotwise.jobs.inference import load_inferred
from depotwise.sinks.csv_stage import CsvStage
from depotwise.sinks.table import StoredTable
from depotwise.sources.landed_csv import (
    bad_records,
    get_feed_files,
    get_feed_layout,
    get_field_by_name,
    get_valid_files,
    split_records,
    parse_valid_records,
)
from depotwise.sources.tables import SCHEMAS, Source, open_tables
from depotwise.storage import create_scratch_folder


def staged_dimension(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-division dimension after a round trip through staged CSV."""
    stage = CsvStage(create_scratch_folder(spark, "staged_dimension"))
    return stage.write(all_divisions(spark, source)).read()


def table_after_recreate_attempt(
    spark: SparkSession, source: Source, table: str = "warehouse"
) -> DataFrame:
    """Store a copy of a table and read it back after a second ``create_if_absent`` call."""
    location = create_scratch_folder(spark, table)
    original_table = StoredTable(location, SCHEMAS[table])
    original_table.create_if_absent()
    original_table.append(open_tables(spark, source)[table])
    reopened_table = StoredTable(location, SCHEMAS[table])
    reopened_table.create_if_absent()
    return reopened_table.read()


def landed_records(
    spark: SparkSession, source: Source, feed: str = "product"
) -> DataFrame:
    """Return the parsed records of a feed's valid files, with their source file and position."""
    files_df = get_feed_files(open_tables(spark, source)["landed_object"], feed)
    return parse_valid_records(files_df.drop("feed"), get_feed_layout(feed))


def parsed_posted_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each landed document's raw ``posted`` value and its parsed integer (null if invalid)."""
    files_df = get_feed_files(open_tables(spark, source)["landed_object"], "defect_doc")
    raw_flags_df = split_records(files_df).select(
        "object_id", "record_no", get_field_by_name("posted").alias("text")
    )
    return raw_flags_df.distinct().withColumn("posted", parse_integral(col("text")))


def feed_with_inferred_types(
    spark: SparkSession, source: Source, feed: str = "stock"
) -> DataFrame:
    """Load a feed's expected columns using schema inference, to show what inference would change.

    Columns missing from every file are returned as null strings.
    """
    layout = get_feed_layout(feed)
    files_df = get_feed_files(open_tables(spark, source)["landed_object"], feed)
    valid_files_df = get_valid_files(files_df, bad_records(files_df, layout))
    tables = load_inferred(valid_files_df, create_scratch_folder(spark, "inferred"))
    df = tables[feed].table.read() if tables else spark.range(0).drop("id")
    missing_cols = {
        name: lit(None).cast("string")
        for name in layout.schema.names
        if name not in df.columns
    }
    return df.withColumns(missing_cols).select(layout.schema.names)
