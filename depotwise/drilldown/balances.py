"""Drill-down datasets for the stock register, on-hand balances and receipts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from depotwise.functions.dates import calendar_days_between, local_time_literal
from depotwise.operators.joins import lookup_join
from depotwise.plans.defect_fact import (
    get_stock_in_scope,
    aggregate_storehouse_balances,
)
from depotwise.plans.items import (
    left_join_fanout,
    get_current_stock,
    holdings,
    get_latest_receipts,
    summarize_receipts,
    join_catalogs,
)
from depotwise.settings import CENTRAL_DEPOT, REPORT_DATE, REPORT_TIME, FactScope
from depotwise.sources.tables import Source, open_tables


def balance_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock register as the jobs read it, with its declared schema."""
    return open_tables(spark, source)["stock"]


def current_register(spark: SparkSession, source: Source) -> DataFrame:
    """Return the register rows that make up the current balance."""
    return get_current_stock(open_tables(spark, source))


def register_in_scope(
    spark: SparkSession, source: Source, scope: FactScope = CENTRAL_DEPOT
) -> DataFrame:
    """Return the register rows in scope for the fact table."""
    return get_stock_in_scope(open_tables(spark, source), scope)


def register_with_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return current register rows with product and storehouse names and their duplicate counts."""
    tables = open_tables(spark, source)
    stock_df = get_current_stock(tables).drop("period")
    catalog_cols = (
        "product",
        "code",
        "product_copies",
        "storehouse",
        "warehouse_copies",
    )
    return join_catalogs(stock_df, tables).select(*stock_df.columns, *catalog_cols)


def summed_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Sum balances by branch, product, item and storehouse, including those that net to zero."""
    tables = open_tables(spark, source)
    return aggregate_storehouse_balances(get_current_stock(tables), tables)


def balances_on_hand(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's holdings: the items with a positive net quantity."""
    return holdings(get_current_stock(open_tables(spark, source)))


def balances_with_load_date(
    spark: SparkSession, source: Source, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the holdings with a constant ``load_date`` set to the local run time."""
    return balances_on_hand(spark, source).withColumn(
        "load_date", local_time_literal(run_time)
    )


def receipt_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest receipt time for each item."""
    return get_latest_receipts(open_tables(spark, source))


def days_since_receipt(
    spark: SparkSession, source: Source, today: date = REPORT_DATE
) -> DataFrame:
    """Return each item's latest receipt time and the calendar days elapsed since then."""
    days = calendar_days_between(col("received"), lit(today))
    return receipt_times(spark, source).withColumn("days", days)


def balances_with_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each holding's latest receipt, if any, and its receipt fan-out in the fact table."""
    tables = open_tables(spark, source)
    joined_df = lookup_join(
        holdings(get_current_stock(tables)),
        summarize_receipts(tables),
        "item_key",
        "left",
    )
    return joined_df.select(
        "branch_id", "item_key", "received", left_join_fanout("factor").alias("factor")
    )
