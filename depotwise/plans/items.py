"""Item and document transformations shared by the stock reports.

An *item* is one unit or lot line of defective goods, identified in the stock register and in
documents by its ``item_key``. A *holding* is an item with a positive balance at a branch.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, struct, when

from depotwise.functions.dates import (
    calendar_days_between,
    descending_time_key,
    timestamp_ntz_literal,
)
from depotwise.functions.numbers import MONEY_TYPE, QUANTITY_TYPE
from depotwise.operators.joins import (
    count_duplicates,
    semi_join,
    lookup_join,
    many_to_many_join,
)
from depotwise.settings import CURRENT_PERIOD, OPERATIONS, UNSET_KEY, Operations
from depotwise.sources.tables import Tables
from depotwise.storage import materialize


def get_current_stock(tables: Tables) -> DataFrame:
    """Return the stock register rows for the current period."""
    return tables["stock"].filter(
        col("period") == timestamp_ntz_literal(CURRENT_PERIOD)
    )


def holdings(stock: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate stock by holding and ``group_cols``, with its balance and minimum product id."""
    return (
        stock.filter(col("item_key").isNotNull())
        .groupBy(*group_cols, "branch_id", "item_key")
        .agg(
            F.min("product_id").alias("product_id"),
            F.sum("qty").cast(QUANTITY_TYPE).alias("qty"),
            F.sum("amount").cast(MONEY_TYPE).alias("amount"),
        )
        .filter(col("qty") > 0)
    )


def get_keyed_defect_lines(tables: Tables) -> DataFrame:
    """Return the defect lines whose item key is neither null nor ``UNSET_KEY``."""
    return tables["defect_line"].filter(col("item_key") != UNSET_KEY)


def filter_tables_by_items(tables: Tables, items: DataFrame) -> Tables:
    """Return ``tables`` with the document lines filtered to the item keys in ``items``."""
    filtered_tables = {
        name: semi_join(tables[name], items, "item_key")
        for name in ("receipt_line", "defect_line")
    }
    return ChainMap(filtered_tables, tables)


def get_headers_for_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the distinct headers referenced by ``lines``, without ``number`` and ``loaded_at``.

    When ``lines`` is small, Spark filters the headers during the scan and shuffles only the
    matches. When it is large, the headers are deduplicated before the join.
    """
    return semi_join(headers.drop("number", "loaded_at").distinct(), lines, "doc_id")


def join_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join lines with a non-null item key to their deduplicated headers."""
    return lookup_join(
        lines.filter(col("item_key").isNotNull()), headers.distinct(), "doc_id"
    )


def get_receipt_lines(tables: Tables, operations: Operations = OPERATIONS) -> DataFrame:
    """Return ``doc_id``, ``item_key`` and ``ts`` for the lines of timestamped intake documents."""
    intakes = tables["receipt_doc"].filter(col("op") == operations.intake)
    return join_headers(tables["receipt_line"], intakes.select("doc_id", "ts").dropna())


def get_latest_receipts(
    tables: Tables, operations: Operations = OPERATIONS
) -> DataFrame:
    """Return each received item's latest intake timestamp as ``received``."""
    return (
        get_receipt_lines(tables, operations)
        .groupBy("item_key")
        .agg(F.max("ts").alias("received"))
    )


def is_posted_with_timestamp() -> Column:
    """Return whether a defect document is posted and has a non-null timestamp."""
    return (col("posted") == 1) & col("ts").isNotNull()


def get_posted_lines(tables: Tables, *ops: str) -> DataFrame:
    """Return posted, timestamped defect lines with ``op`` and ``ts``, limited to ``ops`` if given."""
    headers = tables["defect_doc"].filter(is_posted_with_timestamp())
    if ops:
        headers = headers.filter(col("op").isin(*ops))
    return join_headers(tables["defect_line"], headers.select("doc_id", "op", "ts"))


def summarize_receipts(
    tables: Tables, operations: Operations = OPERATIONS
) -> DataFrame:
    """Return the latest intake (``received``) and fan-out ``factor`` per item on any receipt line.

    The factor is the number of rows produced by left-joining one stock row to the receipt lines
    and then to their intake headers. It is computed without materializing those rows.
    """
    intakes = (
        tables["receipt_doc"]
        .filter(col("op") == operations.intake)
        .select("doc_id", "ts")
    )
    lines = tables["receipt_line"].filter(col("item_key").isNotNull())
    return (
        lookup_join(lines, count_duplicates(intakes, "copies"), "doc_id", "left")
        .groupBy("item_key")
        .agg(
            F.max("ts").alias("received"),
            F.sum(left_join_fanout("copies")).alias("factor"),
        )
    )


def left_join_fanout(match_count_col: str) -> Column:
    """Return a left join's output rows per input row: the match count, or 1 if it is null."""
    return coalesce(match_count_col, lit(1))


def timestamp_for_operation(op: str) -> Column:
    """Return the document's ``ts`` if its operation is ``op``, otherwise null."""
    return when(col("op") == op, col("ts"))


def get_step_events(tables: Tables, operations: Operations = OPERATIONS) -> DataFrame:
    """Return one row per intake, assessment and approval line, with a timestamp column per step."""
    steps = get_posted_lines(tables, *operations.steps).select(
        "item_key",
        "sn",
        timestamp_for_operation(operations.assess).alias("assessed"),
        timestamp_for_operation(operations.approve).alias("approved"),
    )
    intakes = get_receipt_lines(tables, operations).select(
        "item_key", col("ts").alias("received")
    )
    return intakes.unionByName(steps, allowMissingColumns=True)


def nullify_steps_before_receipt(rows: DataFrame) -> DataFrame:
    """Set ``assessed`` and ``approved`` to null unless they are strictly after ``received``."""
    return rows.withColumns(
        {
            step: when(col(step) > col("received"), col(step))
            for step in ("assessed", "approved")
        }
    )


def item_status(tables: Tables, operations: Operations = OPERATIONS) -> DataFrame:
    """Return the latest ``received``, ``assessed``, ``approved`` and ``serial`` per received item.

    A step is valid only after the latest receipt. If any occurrence of a step is valid, its latest
    one is too, so a single aggregation finds all three timestamps. The serial is the minimum one on
    the assessment, falling back to the approval.
    """
    serial = lower("sn")

    def latest_serial(step: str) -> Column:
        sort_key = struct(
            descending_time_key(col(step)), serial.isNull(), serial.alias("serial")
        )
        return F.min(when(col(step).isNotNull(), sort_key))["serial"].alias(
            f"{step}_serial"
        )

    def serial_if_step_valid(step: str) -> Column:
        return when(col(step).isNotNull(), col(f"{step}_serial"))

    timestamp_cols = ("received", "assessed", "approved")
    latest_steps = (
        get_step_events(tables, operations)
        .groupBy("item_key")
        .agg(
            *(F.max(name).alias(name) for name in timestamp_cols),
            *map(latest_serial, timestamp_cols[1:]),
        )
        .filter(col("received").isNotNull())
    )
    return nullify_steps_before_receipt(latest_steps).select(
        "item_key",
        *timestamp_cols,
        coalesce(*map(serial_if_step_valid, timestamp_cols[1:])).alias("serial"),
    )


def days_in_status(as_of: Column) -> Column:
    """Return calendar days since the furthest workflow step, even if an earlier step is newer."""
    return calendar_days_between(coalesce("approved", "assessed", "received"), as_of)


def get_earliest_event_times(events: DataFrame, name: str) -> DataFrame:
    """Return each item's earliest ``ts`` as column ``name``."""
    return events.groupBy("item_key").agg(F.min("ts").alias(name))


def with_next_event(
    items: DataFrame, events: DataFrame, name: str, after: str, strictly: bool = False
) -> DataFrame:
    """Add column ``name`` with each item's earliest event ``ts`` at or after column ``after``.

    ``items`` must have one row per item. If ``strictly`` is set, equal timestamps are excluded.
    """
    is_after = col("ts") > col(after) if strictly else col("ts") >= col(after)
    # Use an inner join and a union: Spark cannot split skewed partitions on a left join's right side.
    candidates = lookup_join(events.select("item_key", "ts"), items, "item_key")
    return (
        candidates.unionByName(items, allowMissingColumns=True)
        .groupBy(*items.columns)
        .agg(F.min(when(is_after, col("ts"))).alias(name))
    )


def first_approvals(
    events: DataFrame, operations: Operations = OPERATIONS
) -> DataFrame:
    """Return each assessed item's first assessment and first approval at or after it, if any."""
    first_assessments = get_earliest_event_times(
        events.filter(col("op") == operations.assess), "assessed"
    )
    approvals = events.filter(col("op") == operations.approve)
    return with_next_event(first_assessments, approvals, "approved", after="assessed")


def get_item_serials(tables: Tables) -> DataFrame:
    """Return the distinct non-null (``item_key``, ``sn``) pairs on defect lines."""
    return tables["defect_line"].select("item_key", "sn").dropna().distinct()


def get_stock_lookup_keys(tables: Tables) -> DataFrame:
    """Return the distinct (``product_id``, lowercase ``serial``) pairs in current stock."""
    item_products = (
        get_current_stock(tables).select("item_key", "product_id").dropna().distinct()
    )
    product_serials = many_to_many_join(
        get_item_serials(tables), materialize(item_products), ["item_key"]
    )
    return product_serials.select("product_id", lower("sn").alias("serial")).distinct()


def get_product_catalog(tables: Tables) -> DataFrame:
    """Return deduplicated products: ``product_id``, ``product``, ``code`` and ``product_copies``."""
    return count_duplicates(
        tables["product"].withColumnRenamed("name", "product"), "product_copies"
    )


def get_warehouse_catalog(tables: Tables) -> DataFrame:
    """Return deduplicated warehouses: ``warehouse_id``, ``storehouse`` and ``warehouse_copies``."""
    warehouses = tables["warehouse"].withColumnRenamed("name", "storehouse")
    return count_duplicates(warehouses, "warehouse_copies")


def join_catalogs(stock: DataFrame, tables: Tables) -> DataFrame:
    """Left-join the product and warehouse catalogs to add their names to stock rows."""
    with_product = lookup_join(stock, get_product_catalog(tables), "product_id", "left")
    return lookup_join(
        with_product, get_warehouse_catalog(tables), "warehouse_id", "left"
    )
