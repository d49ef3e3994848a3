"""Parse supplier service calls into requested keys, response records and outcomes.

A call, whether recorded or live, is a row with ``request``, ``status`` and ``body`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    explode,
    inline,
    struct,
    transform,
    when,
)

from depotwise.functions.messages import decode_answer, decode_request, is_success


def get_supplier_calls(landed_objects: DataFrame) -> DataFrame:
    """Filter landed objects to supplier calls, including duplicate deliveries."""
    return landed_objects.filter(col("feed") == "supplier").drop("feed")


def parse_requested_keys(calls: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each request into one row per key.

    The result has ``keep_cols``, ``product_id`` and ``serial``.
    """
    return calls.select(*keep_cols, inline(decode_request(col("request"))))


def parse_supplier_records(calls: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each successful response into one row per record.

    The result has ``keep_cols``, ``product_id``, ``sn`` and ``supplier_id``.
    """
    successful_calls = calls.filter(is_success(col("status")))
    return successful_calls.select(*keep_cols, inline(decode_answer(col("body"))))


def get_complete_supplier_records(calls: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the response records whose product, serial and supplier are all non-null."""
    return parse_supplier_records(calls, *keep_cols).dropna(
        subset=["product_id", "sn", "supplier_id"]
    )


def with_outcome(calls: DataFrame) -> DataFrame:
    """Add each call's parsed ``records`` array and its ``outcome``.

    The outcome is ``http_error``, ``ok`` (some records), ``empty`` (none) or ``bad_body``.
    """
    success = is_success(col("status"))
    records = col("records")
    outcome = (
        when(~success, "http_error")
        .when(array_size(records) > 0, "ok")
        .when(records.isNotNull() | (col("status") == 204), "empty")
        .otherwise("bad_body")
    )
    decoded = _evaluate_once(when(success, decode_answer(col("body"))))
    return calls.withColumn("records", decoded).withColumn("outcome", outcome)


def get_failed_calls(calls: DataFrame) -> DataFrame:
    """Return the failed calls that should be retried, with their ``outcome``."""
    return with_outcome(calls).filter(has_failed()).drop("records")


def has_failed() -> Column:
    return col("outcome").isin("http_error", "bad_body")


def with_unresolved_keys(calls: DataFrame) -> DataFrame:
    """Add each call's ``outcome``, requested keys (``asked``) and ``unresolved`` keys."""
    resolved_keys = transform(
        F.filter("records", lambda record: record["supplier_id"].isNotNull()),
        lambda record: struct(
            record["product_id"].alias("product_id"), record["sn"].alias("serial")
        ),
    )
    return (
        with_outcome(calls)
        .withColumn("asked", _evaluate_once(decode_request(col("request"))))
        .withColumn(
            "unresolved", coalesce(array_except("asked", resolved_keys), "asked")
        )
        .drop("records")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters do not each re-evaluate it."""
    return explode(array(expr))
