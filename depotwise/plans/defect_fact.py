"""The defective-stock fact table: a branch's stock with its latest documents, age and supplier.

The following quirks are intentional, because downstream consumers rely on them. Join fan-out
multiplies amounts by an item's receipt lines and by duplicate catalog rows. All documents tied
for the latest timestamp are included, posted or not. Warehouses with the same name are merged into
one storehouse. The audits measure these effects, and :mod:`depotwise.plans.ageing` is unaffected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, zeroifnull

from depotwise.functions.dates import day_first_text, local_time_literal
from depotwise.functions.numbers import MONEY_TYPE, QUANTITY_TYPE
from depotwise.operators.joins import (
    FANOUT,
    count_duplicates,
    semi_join,
    lookup_join,
    many_to_many_join,
    replicate_rows,
)
from depotwise.operators.quality import TableRules
from depotwise.plans.items import (
    left_join_fanout,
    get_current_stock,
    days_in_status,
    filter_tables_by_items,
    summarize_receipts,
    timestamp_for_operation,
    nullify_steps_before_receipt,
    join_catalogs,
)
from depotwise.settings import OPERATIONS, FactScope, Operations
from depotwise.sources.supplier_calls import parse_supplier_records
from depotwise.sources.tables import Tables
from depotwise.storage import materialize

# The published columns. The suffix ``op`` stands for the assessment, ``sog`` for the approval and
# ``osnt`` for the receipt.
FACT_COLUMNS = {
    "load_date": "timestamp_ntz",
    "product": "string",
    "nomenclatureguid": "string",
    "serialnumber": "string",
    "code": "string",
    "doc_op": "string",
    "date_doc_op": "timestamp_ntz",
    "doc_sog": "string",
    "date_doc_sog": "timestamp_ntz",
    "time_since_last_status": "int",
    "sum_with_out_vat": MONEY_TYPE,
    "supplier_uuid": "string",
    "storehouse": "string",
    "date_osnt": "timestamp_ntz",
}
FACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FACT_COLUMNS.items()
)

# The maximum column lengths and UUID columns of the published table.
FACT_CONSTRAINTS = TableRules(
    max_lengths={"product": 150, "code": 7, "storehouse": 80},
    guids=("nomenclatureguid", "supplier_uuid"),
)

_LOOKUP_KEY = ("nomenclatureguid", "serialnumber")


def document_label(number: Column, timestamp: Column) -> Column:
    """Format a defect document's title as in the accounting system, omitting a null number."""
    return concat_ws(
        "", lit("Работа с браком "), number, lit(" от "), day_first_text(timestamp)
    )


def get_stock_in_scope(tables: Tables, scope: FactScope) -> DataFrame:
    """Return the current stock register rows for the scope's branch and status."""
    stock_df = get_current_stock(tables).filter(col("status_id") == scope.status_id)
    return (
        stock_df
        if scope.branch_id is None
        else stock_df.filter(col("branch_id") == scope.branch_id)
    )


def aggregate_storehouse_balances(stock: DataFrame, tables: Tables) -> DataFrame:
    """Sum balances per branch, product, item and storehouse, multiplied by the catalog fan-out."""
    catalog_fanout = left_join_fanout("product_copies") * left_join_fanout(
        "warehouse_copies"
    )
    return (
        join_catalogs(stock, tables)
        .groupBy("branch_id", "product_id", "product", "code", "item_key", "storehouse")
        .agg(
            F.sum(col("amount") * catalog_fanout).cast(MONEY_TYPE).alias("amount"),
            F.sum(col("qty") * catalog_fanout).cast(QUANTITY_TYPE).alias("qty"),
        )
    )


def step_lines(tables: Tables, operations: Operations = OPERATIONS) -> DataFrame:
    """Join the item lines of dated assessments and approvals to their deduplicated headers.

    ``copies`` holds the number of identical header rows.
    """
    step_docs_df = tables["defect_doc"].filter(
        col("op").isin(*operations.steps) & col("ts").isNotNull()
    )
    headers_df = count_duplicates(
        step_docs_df.select("doc_id", "number", "op", "ts", "posted"), "copies"
    )
    lines_df = tables["defect_line"].select("doc_id", "item_key", "sn")
    return lookup_join(
        lines_df.filter(col("item_key").isNotNull()), headers_df, "doc_id"
    )


def with_step_times(
    items_df: DataFrame, lines_df: DataFrame, operations: Operations = OPERATIONS
) -> DataFrame:
    """Add ``assessed`` and ``approved``: each step's latest posted timestamp after ``received``."""
    latest_steps_df = (
        lines_df.filter(col("posted") == 1)
        .groupBy("item_key")
        .agg(
            F.max(timestamp_for_operation(operations.assess)).alias("assessed"),
            F.max(timestamp_for_operation(operations.approve)).alias("approved"),
        )
    )
    return nullify_steps_before_receipt(
        lookup_join(items_df, latest_steps_df, "item_key", "left")
    )


def with_step_documents(
    items_df: DataFrame, lines_df: DataFrame, operations: Operations = OPERATIONS
) -> DataFrame:
    """Add ``doc_*`` and ``sn_*`` from every line matching a step's timestamp, posted or not.

    Tied timestamps fan out into multiple rows. A step with a timestamp always has a matching line,
    so an inner join is sufficient, and Spark can split its skewed partitions on both sides.
    Duplicate headers are tracked as a count and expanded into rows at the end. The many-to-many
    join spreads work across tasks at the cost of extra shuffles, so it is used only when the
    largest tie exceeds ``FANOUT``.
    """
    tie_counts_df = lines_df.groupBy("item_key", "op", "ts").agg(
        F.sum("copies").alias("rows")
    )
    max_tie_count = tie_counts_df.agg(zeroifnull(F.max("rows"))).first()[0]
    join_fn = many_to_many_join if max_tie_count > FANOUT else lookup_join
    items_df = items_df.withColumn("_rows", lit(1))
    for suffix, time_col, op in (
        ("op", "assessed", operations.assess),
        ("sog", "approved", operations.approve),
    ):
        step_df = lines_df.filter(col("op") == op).select(
            "item_key",
            col("ts").alias(time_col),
            document_label(col("number"), col("ts")).alias(f"doc_{suffix}"),
            col("sn").alias(f"sn_{suffix}"),
            "copies",
        )
        items_df = (
            join_fn(items_df, step_df, ["item_key", time_col])
            .withColumn("_rows", col("_rows") * col("copies"))
            .drop("copies")
            .unionByName(
                items_df.filter(col(time_col).isNull()), allowMissingColumns=True
            )
        )
    return replicate_rows(items_df, "_rows", most=max_tie_count**2)


def fact_serial() -> Column:
    """Return the lowercased serial number from the assessment, falling back to the approval."""
    return lower(coalesce("sn_op", "sn_sog"))


def ageing_extract(
    tables: Tables, scope: FactScope, run_time: datetime, receipt_fanout: bool = True
) -> DataFrame:
    """Build the fact rows without suppliers, prepending ``branch_id`` for an all-branch scope.

    Disabling ``receipt_fanout`` gives the same rows, but receipt lines do not multiply amounts.
    """
    balances_df = aggregate_storehouse_balances(
        get_stock_in_scope(tables, scope), tables
    )
    # Materialize these because each is read more than once. This also gives Spark their sizes, so
    # it can tell when one is small enough to filter the large tables without shuffling them.
    on_hand_df = materialize(balances_df.filter(col("qty") > 0), "on_hand")
    tables = filter_tables_by_items(tables, on_hand_df)
    operations = scope.operations
    lines_df = materialize(step_lines(tables, operations), "step_lines")
    with_receipts_df = lookup_join(
        on_hand_df, summarize_receipts(tables, operations), "item_key", "left"
    )
    with_times_df = materialize(
        with_step_times(with_receipts_df, lines_df, operations), "timed"
    )

    with_documents_df = with_step_documents(with_times_df, lines_df, operations)
    load_date = local_time_literal(run_time)
    amount = (
        col("amount") * left_join_fanout("factor") if receipt_fanout else col("amount")
    )
    derived_cols = {
        "load_date": load_date,
        "nomenclatureguid": col("product_id"),
        "serialnumber": fact_serial(),
        "date_doc_op": col("assessed"),
        "date_doc_sog": col("approved"),
        "time_since_last_status": days_in_status(load_date),
        "sum_with_out_vat": amount.cast(MONEY_TYPE),
        "date_osnt": col("received"),
    }
    leading_cols = ["branch_id"] if scope.branch_id is None else []
    fact_cols = (name for name in FACT_COLUMNS if name != "supplier_uuid")
    return with_documents_df.withColumns(derived_cols).select(*leading_cols, *fact_cols)


def get_extract_lookup_keys(extract_df: DataFrame) -> DataFrame:
    """Return the distinct non-null (``product_id``, ``serial``) pairs of an ageing extract."""
    return (
        extract_df.select(*_LOOKUP_KEY).toDF("product_id", "serial").dropna().distinct()
    )


def with_suppliers(extract_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Build the fact table by left-joining the extract to the distinct supplier records.

    Each extract row appears once per matching record, or once if there is no match.
    """
    records_df = parse_supplier_records(calls_df).toDF(*_LOOKUP_KEY, "supplier_uuid")
    matched_records_df = semi_join(records_df, extract_df, *_LOOKUP_KEY).distinct()
    leading_cols = (name for name in extract_df.columns if name not in FACT_COLUMNS)
    return lookup_join(extract_df, matched_records_df, _LOOKUP_KEY, "left").select(
        *leading_cols, *FACT_COLUMNS
    )
