"""Reports on the branch network."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from depotwise.functions.dates import (
    calendar_days_between,
    date_from_key,
    truncate_to_month,
    month_sequence,
)
from depotwise.functions.identifiers import guid_text
from depotwise.functions.numbers import is_finite, total
from depotwise.operators.joins import lookup_join
from depotwise.plans.branch_dimension import in_divisions
from depotwise.plans.items import get_current_stock, holdings
from depotwise.settings import FIRST_DAY, LAST_DAY, REPORT_DATE, REPORTED_DIVISIONS
from depotwise.sources.tables import Source, Tables, open_tables


def decode_branches(tables: Tables) -> DataFrame:
    """Return branches with decoded dates, a ``bad_date`` flag and the register's ``branch_id``."""
    open_date = date_from_key(col("date_open_id"))
    close_date = date_from_key(col("date_close_id"))
    is_open_date_invalid = col("date_open_id").isNotNull() & open_date.isNull()
    is_close_date_invalid = col("date_close_id").isNotNull() & close_date.isNull()
    return tables["branch"].withColumns(
        {
            "date_open": open_date,
            "date_close": close_date,
            "bad_date": is_open_date_invalid | is_close_date_invalid,
            "branch_id": guid_text(col("source_id")),
        }
    )


def branch_key_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's leniently decoded dates and GUID, with the GUID in both byte orders."""
    return decode_branches(open_tables(spark, source)).select(
        "id",
        "date_open",
        "date_close",
        "bad_date",
        col("branch_id").alias("guid"),
        guid_text(col("source_id"), mixed_endian=True).alias("guid_mixed"),
    )


def branch_network_by_month(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return openings, closings, open branches and their sales area per region and month.

    Branches without a valid opening date, or that close before they open, are excluded.
    """
    tables = open_tables(spark, source)
    first_month = truncate_to_month(lit(first_day))
    last_month = truncate_to_month(lit(last_day))
    open_month = col("opened_in")
    close_month = col("closed_in")
    month = col("month_start")

    has_valid_dates = ~col("bad_date") & (
        col("date_open") <= coalesce("date_close", "date_open")
    )
    finite_area = when(is_finite(col("sales_area")), col("sales_area"))
    cohorts_df = (
        decode_branches(tables)
        .filter(has_valid_dates)
        .join(tables["city"].select(col("id").alias("city_id"), "region_id"), "city_id")
        .groupBy(
            "region_id",
            truncate_to_month(col("date_open")).alias("opened_in"),
            truncate_to_month(col("date_close")).alias("closed_in"),
        )
        .agg(count("*").alias("branches"), F.sum(finite_area).alias("sales_area"))
    )

    active_from = greatest(open_month, first_month)
    active_to = least(close_month, last_month)
    is_open_at_month_end = ~close_month.eqNullSafe(month)
    metrics = {
        "opened": when(open_month == month, col("branches")),
        "closed": when(close_month == month, col("branches")),
        "open_at_end": when(is_open_at_month_end, col("branches")),
        "sales_area": when(is_open_at_month_end, col("sales_area")),
    }
    monthly_df = (
        cohorts_df.filter(active_from <= active_to)
        .withColumn("month_start", explode(month_sequence(active_from, active_to)))
        .groupBy("region_id", "month_start")
        .agg(*(F.sum(value).alias(name) for name, value in metrics.items()))
    )
    calendar_df = tables["geo_region"].select(
        col("id").alias("region_id"),
        explode(month_sequence(first_month, last_month)).alias("month_start"),
        col("name").alias("region_name"),
    )
    return calendar_df.join(monthly_df, ["region_id", "month_start"], "left").fillna(
        0, list(metrics)
    )


def dim_branch_dropped(
    spark: SparkSession, source: Source, divisions: Collection[int] = REPORTED_DIVISIONS
) -> DataFrame:
    """Return branches dropped from the dimension, with the reason and the orphaned stock amount."""
    tables = open_tables(spark, source)
    territories_df = (
        tables["territory"]
        .groupBy(col("id4").alias("territory_id"))
        .agg(count_if(in_divisions(divisions)).alias("reported_rows"))
    )
    regions_df = tables["geo_region"].select(
        col("id").alias("region_id"), lit(True).alias("found")
    )
    cities_df = (
        tables["city"]
        .join(regions_df, "region_id", "left")
        .select(
            col("id").alias("city_id"), col("found").isNotNull().alias("has_region")
        )
    )
    reason = (
        when(col("reported_rows").isNull(), "no_territory")
        .when(col("has_region").isNull(), "no_city")
        .when(~col("has_region"), "no_region")
        .when(col("reported_rows") == 0, "other_division")
    )
    dropped_df = (
        lookup_join(decode_branches(tables), territories_df, "territory_id", "left")
        .join(cities_df, "city_id", "left")
        .select(col("id").alias("id_branch"), reason.alias("reason"), "branch_id")
        .filter(col("reason").isNotNull())
    )
    stock_amounts_df = (
        get_current_stock(tables)
        .groupBy("branch_id")
        .agg(total("amount").alias("stock_amount"))
    )
    with_stock_df = lookup_join(dropped_df, stock_amounts_df, "branch_id", "left")
    return with_stock_df.select(
        "id_branch", "reason", zeroifnull("stock_amount").alias("stock_amount")
    )


def stock_at_closed_branches(
    spark: SparkSession, source: Source, today: date = REPORT_DATE
) -> DataFrame:
    """Return the branches that closed on or before ``today`` and still hold stock."""
    tables = open_tables(spark, source)
    stock_totals_df = (
        holdings(get_current_stock(tables))
        .groupBy("branch_id")
        .agg(count("*").alias("holdings"), F.sum("amount").alias("amount"))
    )
    closed_branches_df = decode_branches(tables).filter(col("date_close") <= lit(today))
    return lookup_join(closed_branches_df, stock_totals_df, "branch_id").select(
        col("id").alias("id_branch"),
        col("name").alias("branch_name"),
        "date_close",
        calendar_days_between(col("date_close"), lit(today)).alias("days_closed"),
        "holdings",
        "amount",
    )
