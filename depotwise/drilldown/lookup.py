"""Drill-down datasets for the supplier lookup: serial numbers, requests and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, count, lower

from depotwise.lookup.client import build_request_bodies
from depotwise.operators.batching import assign_batch_ids
from depotwise.operators.joins import lookup_join
from depotwise.plans.items import get_stock_lookup_keys, get_item_serials
from depotwise.settings import LOOKUP_BATCH_SIZE
from depotwise.sources.supplier_calls import get_supplier_calls, parse_supplier_records
from depotwise.sources.tables import Source, open_tables


def items_with_serial(spark: SparkSession, source: Source) -> DataFrame:
    """Return the serial numbers entered for each item. Items not listed cannot be looked up."""
    return get_item_serials(open_tables(spark, source))


def serial_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct raw serial number and the lowercase form sent to the service."""
    raw_serials_df = (
        open_tables(spark, source)["defect_line"].select("sn").dropna().distinct()
    )
    return raw_serials_df.withColumn("serial", lower("sn"))


def keys_in_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct lookup keys across all branches."""
    return get_stock_lookup_keys(open_tables(spark, source))


def keys_with_api_field_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lookup keys with API field names, for comparison with the service's logs."""
    field_names = {"serial": "serialNumber", "product_id": "nomenclatureGuid"}
    return (
        keys_in_stock(spark, source)
        .select(*field_names)
        .withColumnsRenamed(field_names)
    )


def lookup_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact key count and the minimum number of requests needed."""
    key_count = count("*")
    min_requests = ceil(key_count / LOOKUP_BATCH_SIZE).alias("fewest_requests")
    return keys_in_stock(spark, source).agg(key_count.alias("key_count"), min_requests)


def batched_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lookup key with its batch id."""
    return assign_batch_ids(keys_in_stock(spark, source), LOOKUP_BATCH_SIZE)


def request_payloads(spark: SparkSession, source: Source) -> DataFrame:
    """Return the JSON request body of each batch."""
    return build_request_bodies(keys_in_stock(spark, source))


def distinct_supplier_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct records from all successful calls, which the fact table joins against."""
    return parse_supplier_records(
        get_supplier_calls(open_tables(spark, source)["landed_object"])
    ).distinct()


def keys_with_suppliers(spark: SparkSession, source: Source) -> DataFrame:
    """Left join lookup keys to supplier records, returning one row per match or a null supplier."""
    suppliers_df = distinct_supplier_records(spark, source).withColumnRenamed(
        "sn", "serial"
    )
    return lookup_join(
        keys_in_stock(spark, source), suppliers_df, ["product_id", "serial"], "left"
    )
