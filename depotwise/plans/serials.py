"""Reports that track physical units by serial number."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    when,
)

from depotwise.functions.identifiers import clean_serial, is_valid_serial
from depotwise.operators.components import group_by_shared_value
from depotwise.operators.joins import count_duplicates, lookup_join
from depotwise.plans.items import (
    get_keyed_defect_lines,
    get_stock_lookup_keys,
    get_posted_lines,
    join_headers,
)
from depotwise.settings import OPERATIONS, Operations
from depotwise.sources.tables import Source, open_tables
from depotwise.storage import materialize


def serial_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group items into cases: connected components of serials shared by returns and exchanges."""
    serial = clean_serial(col("sn"))
    item_serials = get_keyed_defect_lines(open_tables(spark, source)).select(
        "item_key", when(is_valid_serial(serial), serial).alias("serial")
    )
    cases = group_by_shared_value(item_serials, "item_key", "serial")
    return cases.withColumnsRenamed({"root": "case_key", "size": "case_size"})


def serial_mismatch_audit(
    spark: SparkSession, source: Source, operations: Operations = OPERATIONS
) -> DataFrame:
    """Find items with conflicting assessment and approval serials, making the supplier ambiguous."""
    tables = open_tables(spark, source)
    step_headers = tables["defect_doc"].filter(
        (col("posted") == 1) & col("op").isin(*operations.steps)
    )
    return (
        join_headers(tables["defect_line"], step_headers.select("doc_id"))
        .withColumn("serial", clean_serial(col("sn")))
        .filter(col("serial") != "")
        .groupBy("item_key")
        .agg(
            count_distinct("serial").alias("serial_count"),
            F.min("serial").alias("min_serial"),
            F.max("serial").alias("max_serial"),
            count_distinct("doc_id").alias("doc_count"),
        )
        .filter(col("serial_count") > 1)
    )


def placeholder_serials(
    spark: SparkSession, source: Source, min_products: int = 3
) -> DataFrame:
    """Find placeholder serials: those entered for at least ``min_products`` products in stock.

    These keys do not identify a unit, so each wastes a slot in a rate-limited request.
    """
    lookup_keys = get_stock_lookup_keys(open_tables(spark, source))
    return count_duplicates(lookup_keys.select("serial"), "products").filter(
        col("products") >= min_products
    )


def repeat_returns(
    spark: SparkSession, source: Source, operations: Operations = OPERATIONS
) -> DataFrame:
    """Find units, by product and serial, returned as defective under more than one item key."""
    tables = open_tables(spark, source)
    # A serial on a single item cannot be a repeat return, so filter out its lines before the joins.
    filtered_tables = ChainMap(
        {"defect_line": _filter_shared_serials(tables["defect_line"])}, tables
    )
    returns = materialize(
        get_posted_lines(filtered_tables, operations.assess)
        .groupBy("item_key", "serial")
        .agg(F.min("ts").alias("ts")),
        "returns",
    )
    # Flag each returned item with a null-product marker row to avoid reshuffling the other items.
    is_returned = bool_or(col("product_id").isNull())
    item_products = (
        tables["stock"]
        .select("item_key", "product_id")
        .dropna()
        .unionByName(returns.select("item_key"), allowMissingColumns=True)
        .groupBy("item_key")
        .agg(is_returned.alias("is_returned"), F.min("product_id").alias("product_id"))
        .filter(col("is_returned") & col("product_id").isNotNull())
    )
    # Pre-aggregate so that each window partition has at most one row per day, even for a hot serial.
    unit_key = ["product_id", "serial"]
    daily_returns = (
        lookup_join(returns, item_products, "item_key")
        .groupBy(*unit_key, col("ts").cast("date").alias("day"))
        .agg(
            count("*").alias("returns"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    days_since_previous = datediff(
        "day", lag("day").over(Window.partitionBy(unit_key).orderBy("day"))
    )
    return (
        daily_returns.withColumn(
            "gap", when(col("returns") > 1, 0).otherwise(days_since_previous)
        )
        .groupBy(unit_key)
        .agg(
            F.sum("returns").alias("return_count"),
            F.min("first").alias("first_return"),
            F.max("last").alias("last_return"),
            F.min("gap").alias("min_gap_days"),
        )
        .filter(col("return_count") > 1)
    )


def _filter_shared_serials(lines: DataFrame) -> DataFrame:
    """Add a cleaned ``serial`` and keep lines where it is valid and shared by multiple items."""
    serial = clean_serial(col("sn"))
    lines = lines.withColumn("serial", serial).filter(is_valid_serial(col("serial")))
    is_shared = F.min("item_key") != F.max("item_key")
    shared_serials = (
        lines.groupBy("serial").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    # Materializing removes the aggregation from the join's plan, so Spark can split skewed partitions.
    return lines.join(
        materialize(shared_serials.select("serial"), "shared"), "serial", "left_semi"
    )
