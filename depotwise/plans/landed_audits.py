"""Pre-load audits of landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count_distinct,
    count_if,
    least,
    lit,
    regexp_substr,
    split,
    when,
)

from depotwise.functions.numbers import total
from depotwise.periods import Period, to_filter_condition
from depotwise.sources.landed_csv import (
    CSV_FEEDS,
    get_feed_files,
    get_feed_layout,
    validate_each_feed,
    load_decisions,
    parse_valid_records,
)
from depotwise.sources.tables import Source, open_tables

# The year whose periods the landed stock files restate.
RESTATED_YEAR = 2023

# Matches one line, excluding its LF or CRLF terminator.
_LINE_PATTERN = r"(?:[^\r\n]++|\r(?!\n|\z))++"


def guard_non_empty(spark: SparkSession, source: Source) -> DataFrame:
    """Decide whether to load each landed CSV file, skip it as empty or reject it for a bad record."""
    decisions = validate_each_feed(
        open_tables(spark, source)["landed_object"], load_decisions
    )
    return decisions.select(
        "object_id", "feed", "record_count", "bad_records", "decision"
    )


def staged_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each feed's distinct CSV headers with its expected schema."""
    headers = (
        get_feed_files(open_tables(spark, source)["landed_object"], *CSV_FEEDS)
        .groupBy("feed", regexp_substr("body", lit(_LINE_PATTERN)).alias("header"))
        .agg(
            count_distinct("object_id").alias("objects"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
        .filter(col("header").isNotNull())
    )
    actual_cols = split("header", ";")
    cols_by_feed = {feed: lit(get_feed_layout(feed).schema.names) for feed in CSV_FEEDS}
    expected_cols = coalesce(
        *(when(col("feed") == feed, cols_by_feed[feed]) for feed in CSV_FEEDS)
    )
    extra_cols = F.filter(
        actual_cols, lambda name: ~array_contains(expected_cols, name)
    )
    return headers.withColumns(
        {
            "missing_columns": array_join(
                array_except(expected_cols, actual_cols), ","
            ),
            "extra_columns": array_join(extra_cols, ","),
            "reordered": array_intersect(actual_cols, expected_cols)
            != array_intersect(expected_cols, actual_cols),
        }
    )


def period_reconciliation(
    spark: SparkSession, source: Source, year: int = RESTATED_YEAR
) -> DataFrame:
    """Count the rows that a restatement would keep, remove and add, per period and branch."""
    tables = open_tables(spark, source)
    layout = get_feed_layout("stock")
    columns = layout.schema.names
    restated_stock = parse_valid_records(
        get_feed_files(tables["landed_object"], "stock"), layout
    )
    combined_stock = (
        tables["stock"]
        .select(*columns, lit(False).alias("is_new"))
        .unionByName(restated_stock.select(*columns, lit(True).alias("is_new")))
    )
    old_count, new_count = col("old"), col("new")
    unchanged_count = least(old_count, new_count)
    return (
        combined_stock.filter(to_filter_condition(Period.year("period", year)))
        .groupBy(*columns)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .groupBy("period", "branch_id")
        .agg(
            F.sum(unchanged_count).alias("same_rows"),
            F.sum(old_count - unchanged_count).alias("removed_rows"),
            F.sum(new_count - unchanged_count).alias("added_rows"),
            total(col("amount") * (new_count - old_count)).alias("amount_change"),
        )
    )
