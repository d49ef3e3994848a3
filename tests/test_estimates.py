"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from depotwise.definitions import load_sql_definition
from depotwise.plans import estimates
from tests.compare import fetch_sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_lookup_volume(spark, source):
    exact = {
        scope: counts
        for scope, *counts in fetch_sql_rows(
            load_sql_definition("exact_lookup_volume"), source
        )
    }
    rows = estimates.approx_lookup_volume(spark, source).collect()
    assert sorted(row.scope for row in rows) == sorted(exact)
    for row in rows:
        line_count, serial_count = exact[row.scope]
        assert row.line_count == line_count
        assert row.serials == pytest.approx(serial_count, rel=0.05, abs=2)
        assert row.requests == -(-row.serials // 100)
        assert row.wait_seconds == 6 * row.requests


def test_age_percentiles(spark, source):
    exact = dict(fetch_sql_rows(load_sql_definition("exact_holding_ages"), source))
    rows = estimates.approx_age_percentiles(spark, source).collect()
    assert len(rows) == len(exact)
    for row in rows:
        ages = exact[row.branch_id]
        assert row.holdings == len(ages)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, age in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(ages, age) + 1
            max_rank = bisect_right(ages, age)
            tolerance = len(ages) / 100 + 1
            assert age in ages
            assert min_rank - tolerance <= quantile * len(ages) <= max_rank + tolerance


def test_frequent_products(spark, source):
    exact = fetch_sql_rows(load_sql_definition("exact_product_rows"), source)
    assert_frequent_products_match(
        estimates.approx_frequent_products(spark, source), exact
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = (
        "if(id % 200 = 0, 'at the share', if(id % 251 = 1, 'below', hex(id)))"
    )
    stock_df = spark.range(400_000).selectExpr(
        "'defective' AS status_id", f"{product_expr} AS product_id"
    )
    exact = [
        (*row, 400_000)
        for row in stock_df.groupBy(stock_df.columns)
        .count()
        .filter("count > 1")
        .collect()
    ]
    assert_frequent_products_match(
        estimates.approx_frequent_products(spark, {"stock": stock_df}), exact
    )


def assert_frequent_products_match(result_df, exact):
    estimates_by_key = {
        (row.status_id, row.product_id): row for row in result_df.collect()
    }
    for status, product, row_count, total in exact:
        row = estimates_by_key.pop((status, product), None)
        if row is None:
            assert row_count < 0.005 * total
        else:
            assert row_count >= 0.004 * total
            assert abs(row.estimated_rows - row_count) <= 0.001 * total
            assert row.status_rows == total
    assert not estimates_by_key
