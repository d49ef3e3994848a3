"""Audits for data issues that would fail or skew the defective-stock fact, across all branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, inline, struct

from depotwise.functions.numbers import total
from depotwise.operators.joins import count_duplicates, lookup_join
from depotwise.operators.quality import build_violations_array
from depotwise.plans.defect_fact import FACT_CONSTRAINTS
from depotwise.plans.items import (
    left_join_fanout,
    get_current_stock,
    holdings,
    get_latest_receipts,
    summarize_receipts,
    join_catalogs,
)
from depotwise.settings import OPERATIONS, Operations
from depotwise.sources.tables import Source, open_tables


def fact_source_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find values in current stock that violate the fact table's column type constraints."""
    tables = open_tables(spark, source)
    stock = get_current_stock(tables).select("branch_id", "product_id", "warehouse_id")
    enriched_stock = join_catalogs(count_duplicates(stock, "rows"), tables)
    enriched_stock = enriched_stock.withColumnRenamed("product_id", "nomenclatureguid")
    checks = [
        check
        for check in FACT_CONSTRAINTS.value_checks()
        if check.column in enriched_stock.columns
    ]
    return (
        enriched_stock.select(
            "branch_id", "rows", inline(build_violations_array(checks))
        )
        .groupBy("column_name", "bad_value", "rule")
        .agg(
            F.sum("rows").alias("stock_rows"),
            count_distinct("branch_id").alias("branches"),
        )
    )


def receipt_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure, per branch, how much joining receipt lines before aggregating inflates stock."""
    tables = open_tables(spark, source)
    fanout = left_join_fanout("factor")
    return (
        lookup_join(
            holdings(get_current_stock(tables)),
            summarize_receipts(tables),
            "item_key",
            "left",
        )
        .groupBy("branch_id")
        .agg(
            count("*").alias("holdings"),
            count_if(fanout > 1).alias("inflated"),
            F.max(fanout).alias("max_factor"),
            total("amount").alias("true_amount"),
            total(col("amount") * fanout).alias("joined_amount"),
        )
    )


def tied_document_audit(
    spark: SparkSession, source: Source, operations: Operations = OPERATIONS
) -> DataFrame:
    """Find items with a tie for the latest assessment or approval, which duplicates fact rows.

    Line-header pairs are counted by multiplying duplicate counts, without materializing the pairs.
    """
    tables = open_tables(spark, source)
    step_headers = tables["defect_doc"].filter(col("op").isin(*operations.steps))
    header_counts = count_duplicates(
        step_headers.select("doc_id", "op", "ts", "posted"), "headers"
    )
    line_counts = count_duplicates(
        tables["defect_line"].select("doc_id", "item_key").dropna(), "lines"
    )
    counts_by_timestamp = (
        lookup_join(line_counts, header_counts, "doc_id")
        .groupBy("item_key", "op", "ts")
        .agg(
            F.sum(col("lines") * col("headers")).alias("pair_count"),
            count("*").alias("doc_count"),
            count_if(~col("posted").eqNullSafe(1)).alias("unposted_docs"),
        )
    )
    latest_ties = (
        counts_by_timestamp.filter(col("unposted_docs") < col("doc_count"))
        .groupBy("item_key", "op")
        .agg(
            F.max(struct("ts", "pair_count", "doc_count", "unposted_docs")).alias(
                "latest"
            )
        )
        .filter(col("latest.pair_count") > 1)
    )
    return (
        latest_ties.join(get_latest_receipts(tables, operations), "item_key")
        .filter(col("latest.ts") > col("received"))
        .select("item_key", "op", "latest.*")
    )
