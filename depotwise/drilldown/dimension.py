"""Drill-down datasets for each step of building the branch dimension."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from depotwise.functions.dates import date_from_key, date_key_digits
from depotwise.functions.identifiers import guid_text
from depotwise.operators.quality import VIOLATIONS_COL, cast_and_validate
from depotwise.plans.branch_dimension import (
    DIMENSION_CONSTRAINTS,
    build_dimension,
    in_divisions,
    open_status_label,
    join_branch_locations,
)
from depotwise.settings import REPORTED_DIVISIONS
from depotwise.sources.tables import Source, open_tables


def reported_territories(
    spark: SparkSession, source: Source, divisions: Collection[int] = REPORTED_DIVISIONS
) -> DataFrame:
    """Return the territories whose branches are included in the dimension."""
    return open_tables(spark, source)["territory"].filter(in_divisions(divisions))


def branch_parents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hierarchy and geography ids of each branch that has both."""
    return join_branch_locations(open_tables(spark, source)).select(
        "branch.id", "id2", "id3", "id4", "city_id", "region_id"
    )


def date_keys_as_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's date keys cast to strings, before parsing."""
    return _decode_branch_date_keys(spark, source, lambda key: key.cast("string"))


def date_key_day_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``yyyyMMdd`` prefix of each branch's date keys."""
    return _decode_branch_date_keys(spark, source, date_key_digits)


def branch_dates(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Return branch opening and closing dates. If ``strict``, a malformed key fails the query."""
    return _decode_branch_date_keys(
        spark, source, lambda key: date_from_key(key, strict)
    )


def branch_open_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's open status label and the closing date key it is derived from."""
    label = open_status_label(col("date_close_id")).alias("is_open")
    return open_tables(spark, source)["branch"].select("id", "date_close_id", label)


def accounting_guids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the accounting system GUID of each branch and city."""
    tables = open_tables(spark, source)
    guid = guid_text(col("source_id")).alias("guid")
    branches_df, cities_df = (
        tables[kind].select(lit(kind).alias("kind"), "id", guid)
        for kind in ("branch", "city")
    )
    return branches_df.unionByName(cities_df)


def all_divisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the 26-column branch dimension for all divisions."""
    return build_dimension(open_tables(spark, source))


def dimension_with_narrow_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the all-division dimension to a schema with 32-bit ids and count violations per row."""
    df = all_divisions(spark, source)
    target_fields = [
        StructField(c.name, IntegerType()) if c.dataType == LongType() else c
        for c in df.schema
    ]
    return cast_and_validate(
        df, StructType(target_fields), DIMENSION_CONSTRAINTS
    ).withColumn(VIOLATIONS_COL, size(VIOLATIONS_COL))


def _decode_branch_date_keys(
    spark: SparkSession, source: Source, decode: Callable[[Column], Column]
) -> DataFrame:
    date_cols = (
        decode(col(f"{name}_id")).alias(name) for name in ("date_open", "date_close")
    )
    return open_tables(spark, source)["branch"].select("id", *date_cols)
