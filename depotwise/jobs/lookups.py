"""Look up suppliers for all current stock and save failed requests for retry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from depotwise.lookup.client import LookupClient, lookup_with_retries, store_requests
from depotwise.plans.items import get_stock_lookup_keys
from depotwise.sinks.table import StoredTable
from depotwise.sources.supplier_calls import (
    has_failed,
    get_supplier_calls,
    parse_requested_keys,
    parse_supplier_records,
    with_unresolved_keys,
)
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, materialize, create_scratch_folder


def fetch_stock_supplier_records(
    tables: Tables, client: LookupClient, work_dir: Folder
) -> DataFrame:
    """Look up every key in current stock and return the records from the stored responses."""
    return parse_supplier_records(client.ask(get_stock_lookup_keys(tables), work_dir))


def resolve_stock_suppliers(
    tables: Tables, clients: Sequence[LookupClient], work_dir: Folder
) -> DataFrame:
    """Return each key in current stock with its supplier, retrying unresolved keys."""
    return lookup_with_retries(clients, get_stock_lookup_keys(tables), work_dir)


def triage_calls(calls_df: DataFrame, retry_dir: Folder) -> DataFrame:
    """Classify recorded calls by outcome and write the failed requests to ``retry_dir``."""
    is_failed = has_failed()
    summary_df = with_unresolved_keys(calls_df).select(
        "object_id",
        "outcome",
        size("asked").alias("keys_asked"),
        size("unresolved").alias("keys_unresolved"),
        when(is_failed, col("request")).alias("request"),
    )
    deduplicated_df = materialize(summary_df.distinct(), "calls")
    StoredTable(retry_dir, "object_id bigint, outcome string, request string").replace(
        deduplicated_df.filter(is_failed)
    )
    return deduplicated_df.drop("request")


def lookup_partial_failure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outcome and the number of unresolved keys for each recorded call."""
    calls_df = get_supplier_calls(open_tables(spark, source)["landed_object"])
    return triage_calls(calls_df, create_scratch_folder(spark, "requests_to_retry"))


def lookup_request_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Return each key in current stock with its batch, decoded from the stored request bodies."""
    keys_df = get_stock_lookup_keys(open_tables(spark, source))
    requests = store_requests(keys_df, create_scratch_folder(spark, "requests"))
    batched_keys_df = parse_requested_keys(requests.bodies, "batch_id", "batch_size")
    return batched_keys_df.select("product_id", "serial", "batch_id", "batch_size")
