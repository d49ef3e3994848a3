"""Approximate metrics from fixed-size sketches, which are partially merged before the shuffle."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from depotwise.functions.dates import calendar_days_between
from depotwise.operators.joins import lookup_join
from depotwise.plans.items import (
    get_current_stock,
    holdings,
    is_posted_with_timestamp,
    get_latest_receipts,
)
from depotwise.settings import LOOKUP_BATCH_SIZE, LOOKUP_INTERVAL_SECONDS, REPORT_DATE
from depotwise.sources.tables import Source, open_tables

# 2**14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def approx_lookup_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct serials, lookup requests and wait time, per month and overall."""
    tables = open_tables(spark, source)
    headers_df = (
        tables["defect_doc"]
        .filter(is_posted_with_timestamp())
        .select("doc_id", "ts")
        .distinct()
    )
    # Hash the serial because the HLL sketch ignores empty strings, which are valid serials.
    serial_hash = xxhash64(lower("sn"))
    monthly_df = (
        lookup_join(tables["defect_line"], headers_df, "doc_id")
        .filter(col("sn").isNotNull())
        .groupBy(date_format(col("ts").cast("date"), "yyyy-MM").alias("scope"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(serial_hash, _HLL_BITS).alias("sketch"),
        )
    )
    overall_df = monthly_df.agg(
        lit("all").alias("scope"),
        zeroifnull(F.sum("line_count")).alias("line_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    serial_count = hll_sketch_estimate("sketch")
    request_count = ceil(serial_count / LOOKUP_BATCH_SIZE)
    return monthly_df.unionByName(overall_df).select(
        "scope",
        "line_count",
        serial_count.alias("serials"),
        request_count.alias("requests"),
        (request_count * LOOKUP_INTERVAL_SECONDS).alias("wait_seconds"),
    )


def approx_age_percentiles(
    spark: SparkSession, source: Source, today: date = REPORT_DATE
) -> DataFrame:
    """Estimate the p50, p90 and p99 of days since the latest receipt for each branch's holdings."""
    tables = open_tables(spark, source)
    ages_df = get_latest_receipts(tables).withColumn(
        "age", calendar_days_between(col("received"), lit(today))
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("age", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        lookup_join(holdings(get_current_stock(tables)), ages_df, "item_key")
        .groupBy("branch_id")
        .agg(
            count("*").alias("holdings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Find products with at least ``share`` of a status's register rows, with estimated counts.

    The count error is less than ``share / 10`` of the status's rows, so the result includes every
    product at or above ``share`` and none below ``0.8 * share``.
    """
    max_error = share / 10
    threshold = share - max_error
    # A frequent-items sketch that tracks m items has an error of at most 3.5 / m of its rows.
    top_k = math.ceil(1 / (threshold - max_error))
    max_items_tracked = math.ceil(3.5 / max_error)
    return (
        open_tables(spark, source)["stock"]
        .filter(col("status_id").isNotNull() & col("product_id").isNotNull())
        .groupBy("status_id")
        .agg(
            expr(f"approx_top_k(product_id, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
            count("*").alias("status_rows"),
        )
        .select(
            "status_id",
            inline("top").alias("product_id", "estimated_rows"),
            "status_rows",
        )
        .filter(col("estimated_rows") >= threshold * col("status_rows"))
    )
