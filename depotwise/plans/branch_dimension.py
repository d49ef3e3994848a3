"""The branch dimension: one row per branch with its territory hierarchy and geography."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from depotwise.functions.dates import date_from_key
from depotwise.functions.identifiers import guid_text
from depotwise.operators.quality import (
    TableRules,
    build_conversion_check,
    with_violations,
)
from depotwise.sources.tables import Tables

# The values of ``is_open``.
OPEN = "Действующий"
CLOSED = "Закрытый"

# The primary key, maximum column lengths and UUID columns of the published table.
DIMENSION_CONSTRAINTS = TableRules(
    primary_key="id_branch",
    max_lengths={
        "branch_name": 50,
        "division_name": 25,
        "rrs_lvl_1_name": 35,
        "rrs_lvl_2_name": 50,
        "branch_type": 35,
        "city_name": 50,
        "region_name": 50,
        "code_division": 7,
        "rrs_lvl_1_code": 7,
        "rrs_lvl_2_code": 7,
        "format": 50,
    },
    guids=("source_id", "city_source_id"),
)

# Each entry is (decoded column, rule violated if decoding fails, source column).
_DECODED_COLUMNS = (
    ("date_open", "bad_date", "branch.date_open_id"),
    ("date_close", "bad_date", "branch.date_close_id"),
    ("source_id", "bad_guid", "branch.source_id"),
    ("city_source_id", "bad_guid", "city.source_id"),
)


def open_status_label(close_date_key: Column) -> Column:
    """Return ``CLOSED`` for any non-null close date key, even a future one, otherwise ``OPEN``."""
    return when(close_date_key.isNull(), OPEN).otherwise(CLOSED)


def in_divisions(divisions: Collection[int]) -> Column:
    """Return whether a territory row belongs to one of ``divisions``."""
    return col("id2").isin(list(divisions))


def join_branch_locations(
    tables: Tables, divisions: Collection[int] | None = None
) -> DataFrame:
    """Join branches to ``territory``, ``city`` and ``geo_region``, aliased by table name.

    Branches with no match in one of the three are dropped, as are those outside ``divisions``
    if it is given.
    """
    branch_df, territory_df, city_df, region_df = (
        tables[name].alias(name)
        for name in ("branch", "territory", "city", "geo_region")
    )
    if divisions is not None:
        territory_df = territory_df.filter(in_divisions(divisions))
    return (
        branch_df.join(territory_df, col("branch.territory_id") == col("territory.id4"))
        .join(city_df, col("branch.city_id") == col("city.id"))
        .join(region_df, col("city.region_id") == col("geo_region.id"))
    )


def get_dimension_columns() -> list[Column]:
    """Return the 26 dimension columns to select from :func:`join_branch_locations`."""
    return [
        col("branch.id").alias("id_branch"),
        col("branch.name").alias("branch_name"),
        col("territory.id2").alias("fk_division"),
        col("territory.name2").alias("division_name"),
        col("territory.id3").alias("fk_rrs_lvl_1"),
        col("territory.name3").alias("rrs_lvl_1_name"),
        col("territory.id4").alias("fk_rrs_lvl_2"),
        col("territory.name4").alias("rrs_lvl_2_name"),
        date_from_key(col("branch.date_open_id")).alias("date_open"),
        date_from_key(col("branch.date_close_id")).alias("date_close"),
        col("branch.type").alias("branch_type"),
        col("city.id").alias("fk_city"),
        col("city.name").alias("city_name"),
        col("geo_region.id").alias("fk_region"),
        col("geo_region.name").alias("region_name"),
        open_status_label(col("branch.date_close_id")).alias("is_open"),
        col("branch.total_area"),
        col("branch.sales_area"),
        col("branch.rental_rate"),
        col("branch.code").alias("code_branch"),
        guid_text(col("branch.source_id")).alias("source_id"),
        guid_text(col("city.source_id")).alias("city_source_id"),
        col("territory.code2").alias("code_division"),
        col("territory.code3").alias("rrs_lvl_1_code"),
        col("territory.code4").alias("rrs_lvl_2_code"),
        col("branch.format"),
    ]


def build_dimension(
    tables: Tables, divisions: Collection[int] | None = None
) -> DataFrame:
    """Build the branch dimension for ``divisions``, or for all divisions by default."""
    return join_branch_locations(tables, divisions).select(get_dimension_columns())


def build_validated_dimension(
    tables: Tables, divisions: Collection[int] | None = None
) -> DataFrame:
    """Build the branch dimension with a ``violations`` column.

    Keys are decoded leniently, and a key that fails to decode is reported as a violation.
    """
    raw_cols = {
        f"_raw_{column}": col(source_col) for column, _, source_col in _DECODED_COLUMNS
    }
    dimension_df = join_branch_locations(tables, divisions).select(
        *get_dimension_columns(),
        *(value.alias(name) for name, value in raw_cols.items()),
    )
    decode_checks = [
        build_conversion_check(column, rule, col(f"_raw_{column}"), col(column))
        for column, rule, _ in _DECODED_COLUMNS
    ]
    return with_violations(dimension_df, DIMENSION_CONSTRAINTS, decode_checks).drop(
        *raw_cols
    )
