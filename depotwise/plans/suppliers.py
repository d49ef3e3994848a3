"""Reports on recorded supplier service responses, and inference of missing suppliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lower,
    min_by,
    posexplode,
    struct,
    when,
)

from depotwise.functions.dates import descending_time_key
from depotwise.functions.identifiers import clean_serial, is_valid_serial
from depotwise.functions.messages import decode_answer, is_success
from depotwise.functions.numbers import total
from depotwise.operators.joins import (
    count_duplicates,
    anti_join,
    lookup_join,
    deduplicate_by_key,
)
from depotwise.operators.near_match import match_within_one_edit
from depotwise.operators.propagation import propagate_labels
from depotwise.plans.ageing import get_holdings_with_age, is_overdue
from depotwise.plans.items import get_keyed_defect_lines, get_stock_lookup_keys
from depotwise.settings import REPORT_DATE
from depotwise.sources.supplier_calls import (
    get_complete_supplier_records,
    get_supplier_calls,
    parse_requested_keys,
    parse_supplier_records,
)
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import materialize

_UNIT_KEY = ("product_id", "serial")


def latest_supplier(timestamp_col: str) -> Column:
    """Return an aggregate that selects the latest supplier, breaking ties by the smallest id."""
    return F.min(struct(descending_time_key(col(timestamp_col)), "supplier_id"))[
        "supplier_id"
    ]


def get_unresolved_keys(tables: Tables) -> DataFrame:
    """Return the lookup keys in current stock with no exact supplier match in any response."""
    records = get_complete_supplier_records(get_supplier_calls(tables["landed_object"]))
    return anti_join(
        get_stock_lookup_keys(tables),
        records.withColumnRenamed("sn", "serial"),
        *_UNIT_KEY,
    )


def supplier_reply_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Decode successful responses into one row per record, numbered from 1 within each call."""
    calls = get_supplier_calls(open_tables(spark, source)["landed_object"])
    successful_calls = calls.filter(is_success(col("status"))).select(
        "object_id", "landed_at", "body"
    )
    records = deduplicate_by_key(successful_calls, "object_id").select(
        "*", posexplode(decode_answer(col("body"))).alias("place", "record")
    )
    return records.select(
        "object_id", (col("place") + 1).alias("record_no"), "landed_at", "record.*"
    )


def supplier_lookup_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unresolved keys in current stock with their request count and last request time."""
    tables = open_tables(spark, source)
    request_stats = (
        parse_requested_keys(
            get_supplier_calls(tables["landed_object"]), "object_id", "landed_at"
        )
        .groupBy(*_UNIT_KEY)
        .agg(
            count_distinct("object_id").alias("times_asked"),
            F.max("landed_at").alias("last_asked"),
        )
    )
    return (
        get_unresolved_keys(tables)
        .join(request_stats, list(_UNIT_KEY), "left")
        .fillna(0, ["times_asked"])
    )


def supplier_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find units for which the service returned multiple suppliers, which duplicates fact rows."""
    calls = get_supplier_calls(open_tables(spark, source)["landed_object"])
    records = get_complete_supplier_records(calls, "object_id", "landed_at").withColumn(
        "serial", lower("sn")
    )
    call_count = count_distinct("object_id")
    return (
        records.groupBy(*_UNIT_KEY)
        .agg(
            count_distinct("supplier_id").alias("supplier_count"),
            call_count.alias("call_count"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
            (count_distinct("object_id", "supplier_id") > call_count).alias(
                "in_one_call"
            ),
        )
        .filter(col("supplier_count") > 1)
    )


def serial_near_match(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match unresolved keys to suppliers, ignoring padding and case and allowing one edit."""
    tables = open_tables(spark, source)

    def prepare_for_matching(df: DataFrame, serial_col: str) -> DataFrame:
        cleaned = df.withColumns(
            {"block": col("product_id"), "text": clean_serial(col(serial_col))}
        )
        return cleaned.filter(is_valid_serial(col("text")))

    unresolved_keys = materialize(
        prepare_for_matching(get_unresolved_keys(tables), "serial"), "keys"
    )
    records = prepare_for_matching(
        get_complete_supplier_records(get_supplier_calls(tables["landed_object"])), "sn"
    )
    candidate = struct(col("sn").alias("matched_sn"), "supplier_id")
    matches = match_within_one_edit(
        unresolved_keys, records.select("block", "text", candidate.alias("choice"))
    )
    return lookup_join(unresolved_keys, matches, ["block", "text"]).select(
        *_UNIT_KEY, "choice.*", "distance"
    )


def get_item_suppliers(tables: Tables) -> DataFrame:
    """Return each item's minimum ``supplier_id`` across its serials, matched case-insensitively."""
    suppliers_by_serial = (
        parse_supplier_records(get_supplier_calls(tables["landed_object"]))
        .dropna(subset=["sn", "supplier_id"])
        .groupBy(lower("sn").alias("serial"))
        .agg(F.min("supplier_id").alias("supplier_id"))
    )
    item_serials = get_keyed_defect_lines(tables).select(
        "item_key", lower("sn").alias("serial")
    )
    matches = lookup_join(item_serials, suppliers_by_serial, "serial")
    return matches.groupBy("item_key").agg(F.min("supplier_id").alias("supplier_id"))


def supplier_propagation(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve item suppliers by serial (``round_no`` 0), then propagate them via delivery lots."""
    tables = open_tables(spark, source)
    item_lots = (
        get_keyed_defect_lines(tables)
        .select("item_key", "lot_id")
        .toDF("member", "group")
    )
    labelled_items = propagate_labels(
        item_lots, get_item_suppliers(tables).toDF("member", "label")
    )
    return labelled_items.toDF("item_key", "supplier_id", "round_no")


def lot_supplier_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each lot's most common supplier and its share, a confidence measure for propagation."""
    tables = open_tables(spark, source)
    item_lots = (
        get_keyed_defect_lines(tables).select("item_key", "lot_id").dropna().distinct()
    )
    lot_suppliers = lookup_join(
        item_lots, get_item_suppliers(tables), "item_key"
    ).select("lot_id", "supplier_id")
    item_count = col("items")
    return (
        count_duplicates(lot_suppliers, "items")
        .groupBy("lot_id")
        .agg(
            min_by("supplier_id", struct(-item_count, "supplier_id")).alias(
                "supplier_id"
            ),
            count("*").alias("supplier_count"),
            F.sum(item_count).alias("known_items"),
            (F.max(item_count) / F.sum(item_count)).alias("agreement"),
        )
    )


def supplier_defect_exposure(
    spark: SparkSession, source: Source, today: date = REPORT_DATE
) -> DataFrame:
    """Aggregate the stock on hand claimable from each supplier, counting each holding once."""
    tables = open_tables(spark, source)
    latest_suppliers = (
        get_complete_supplier_records(
            get_supplier_calls(tables["landed_object"]), "landed_at"
        )
        .groupBy("product_id", col("sn").alias("serial"))
        .agg(latest_supplier("landed_at").alias("supplier_id"))
    )
    return (
        lookup_join(
            get_holdings_with_age(tables, today), latest_suppliers, _UNIT_KEY, "left"
        )
        .groupBy("supplier_id")
        .agg(
            count("*").alias("holdings"),
            count_distinct("branch_id").alias("branches"),
            count_distinct("product_id").alias("products"),
            total("amount").alias("amount"),
            total(when(is_overdue(), col("amount"))).alias("overdue_amount"),
            F.max("age_days").alias("max_age"),
        )
    )
