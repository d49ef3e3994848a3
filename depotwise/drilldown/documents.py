"""Drill-down datasets for deriving each item's latest assessment and approval from defect documents.

When a header is duplicated, ``copies`` is the number of rows a plain join would produce per line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from depotwise.functions.dates import day_first_text
from depotwise.operators.joins import lookup_join, replicate_rows
from depotwise.plans.defect_fact import (
    document_label,
    fact_serial,
    step_lines,
    with_step_documents,
    with_step_times,
)
from depotwise.plans.items import days_in_status, item_status, get_latest_receipts
from depotwise.settings import OPERATIONS, REPORT_DATE
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import materialize


def document_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's timestamp, both raw and formatted as in its label."""
    formatted_ts = day_first_text(col("ts")).alias("shown")
    return open_tables(spark, source)["defect_doc"].select("doc_id", "ts", formatted_ts)


def document_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's label, used to trace a fact row back to its ``doc_id``."""
    label = document_label(col("number"), col("ts")).alias("document")
    return open_tables(spark, source)["defect_doc"].select("doc_id", label)


def assessment_and_approval_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line items of all timestamped assessments and approvals, with header fields."""
    lines_df = step_lines(open_tables(spark, source))
    return lines_df.select("doc_id", "item_key", "sn", "op", "ts", "posted", "copies")


def steps_after_receipt(spark: SparkSession, source: Source) -> DataFrame:
    """Return the qualifying steps: posted and strictly later than the item's latest receipt."""
    tables = open_tables(spark, source)
    return (
        lookup_join(step_lines(tables), get_latest_receipts(tables), "item_key")
        .filter((col("posted") == 1) & (col("ts") > col("received")))
        .select("item_key", "received", "doc_id", "op", "ts", "copies")
    )


def lines_at_latest_step(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines at the latest qualifying timestamp per item and step, posted or not."""
    lines_df = _get_latest_lines(open_tables(spark, source))
    return lines_df.select("item_key", "op", "ts", "doc_id", "posted", "sn", "copies")


def latest_step_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest documents per item and step, keeping ties and duplicates as in the fact."""
    expanded_df = replicate_rows(
        _get_latest_lines(open_tables(spark, source)), "copies"
    )
    label = document_label(col("number"), col("ts")).alias("document")
    return expanded_df.select("item_key", "op", "ts", "sn", label)


def pivoted_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each received item with its latest assessment and approval pivoted into columns."""
    pivoted_df = with_step_documents(
        *_build_step_times_and_lines(open_tables(spark, source))
    )
    return pivoted_df.select(
        "item_key",
        "received",
        "doc_op",
        "assessed",
        "sn_op",
        "doc_sog",
        "approved",
        "sn_sog",
    )


def resolved_serials(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's serial number in the fact table and the two candidate values."""
    resolved_serial = fact_serial().alias("serialnumber")
    return pivoted_steps(spark, source).select(
        "item_key", "sn_op", "sn_sog", resolved_serial
    )


def item_ages(
    spark: SparkSession, source: Source, today: date = REPORT_DATE
) -> DataFrame:
    """Return each received item's days in status and the three candidate start timestamps."""
    status_df = item_status(open_tables(spark, source)).drop("serial")
    return status_df.withColumn("age_days", days_in_status(lit(today)))


def _build_step_times_and_lines(tables: Tables) -> tuple[DataFrame, DataFrame]:
    lines_df = materialize(step_lines(tables), "step_lines")
    return (
        materialize(with_step_times(get_latest_receipts(tables), lines_df), "timed"),
        lines_df,
    )


def _get_latest_lines(tables: Tables) -> DataFrame:
    items_df, lines_df = _build_step_times_and_lines(tables)
    times_by_op_df = items_df.withColumnsRenamed(
        {"assessed": OPERATIONS.assess, "approved": OPERATIONS.approve}
    )
    step_times_df = times_by_op_df.unpivot(
        "item_key", list(OPERATIONS.steps), "op", "ts"
    )
    return lookup_join(lines_df, step_times_df, step_times_df.columns, "left_semi")
