"""Tests that the models beat naive baselines on held-out data and handle degenerate input."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col

from depotwise.definitions import load_sql_definition
from depotwise.models.approval_delay import (
    approval_delay_model,
    fit_delay_model,
    predict_delays,
)
from depotwise.models.branch_segments import MEASURES, branch_segments
from depotwise.models.intake_forecast import intake_forecast
from depotwise.models.supplier_guess import supplier_prediction
from depotwise.sources.tables import open_tables
from tests.builders import make_response_body, at, make_df, table
from tests.compare import to_multiset, fetch_sql_rows

TRAIN_CUTOFF = at("2022-11-01")


@pytest.fixture(params=["large", "small", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approval_delays(spark, source):
    items = [
        (
            item,
            assessed,
            approved,
            approved and (approved.date() - assessed.date()).days,
        )
        for item, assessed, approved in fetch_sql_rows(
            load_sql_definition("first_approvals"), source
        )
    ]
    rows = approval_delay_model(spark, source).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (i, a, days) for i, a, _, days in items if a >= TRAIN_CUTOFF
    )
    assert all(0 <= row.predicted_days < math.inf for row in rows)

    train_delays = [
        days for _, _, approved, days in items if approved and approved < TRAIN_CUTOFF
    ]
    if len(train_delays) >= 1000:
        labelled_rows = [row for row in rows if row.actual_days is not None]
        median_delay = median(train_delays)
        mae = mean(abs(row.actual_days - row.predicted_days) for row in labelled_rows)
        assert mae <= 0.7 * mean(
            abs(row.actual_days - median_delay) for row in labelled_rows
        )


def test_saved_delay_model_handles_outliers_and_unseen_categories(spark, folder):
    schema = "kind string, branch string, price string, actual_days int"
    delays = (
        [("cable", 1)] * 50
        + [("mouse", 9)] * 50
        + [("fridge", 40)] * 50
        + [("fridge", 8000)]
    )
    fit_delay_model(
        make_df(spark, schema, [(kind, "", "", days) for kind, days in delays]), folder
    )
    kinds = ("cable", "fridge", "new")
    items_df = make_df(spark, schema, [(kind, "new", "new", None) for kind in kinds])
    predictions = {
        row.kind: row.predicted_days
        for row in predict_delays(items_df, folder).collect()
    }
    assert predictions == pytest.approx({"cable": 1, "fridge": 40, "new": 9}, rel=0.1)


def test_supplier_prediction(spark, source):
    units = fetch_sql_rows(load_sql_definition("labelled_units"), source)
    train_units = [unit[:3] for unit in units if unit[3] < TRAIN_CUTOFF]
    rows = supplier_prediction(spark, source).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        unit[:3] for unit in units if unit[3] >= TRAIN_CUTOFF
    )
    assert {row.predicted_supplier for row in rows} <= {
        supplier for *_, supplier in train_units
    }

    if len(train_units) >= 1000:
        supplier_counts = defaultdict(Counter)
        for product, _, supplier in train_units:
            supplier_counts[product][supplier] += 1
        most_common_supplier = {
            product: min((-n, s) for s, n in counts.items())[1]
            for product, counts in supplier_counts.items()
        }
        baseline_accuracy = mean(
            most_common_supplier.get(row.product_id) == row.actual_supplier
            for row in rows
        )
        accuracy = mean(row.predicted_supplier == row.actual_supplier for row in rows)
        assert accuracy >= baseline_accuracy + 0.15


def test_supplier_prediction_is_null_without_training_data(spark):
    landed_df = table(
        spark,
        "landed_object",
        [(1, "supplier", TRAIN_CUTOFF, 200, None, make_response_body(("p", "S", "x")))],
    )
    predictions_df = supplier_prediction(spark, {"landed_object": landed_df})
    assert to_multiset(predictions_df) == to_multiset([("p", "s", "x", None)])


def test_intake_forecast(spark, source):
    volumes = {
        (op, day): n
        for op, day, n in fetch_sql_rows(load_sql_definition("daily_volumes"), source)
    }
    train_start = date(2021, 3, 1)
    forecast_dates = [date(2023, 2, day) for day in range(1, 29)]
    train_totals = Counter()
    for (op, day), n in volumes.items():
        if train_start <= day < forecast_dates[0]:
            train_totals[op] += n
    rows = intake_forecast(spark, source).collect()
    expected = (
        (op, day, volumes.get((op, day), 0))
        for op in train_totals
        for day in forecast_dates
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(0 <= row.forecast < math.inf for row in rows)

    if train_totals.total() >= 20_000:
        train_days = (forecast_dates[0] - train_start).days
        baseline_sse = sum(
            (row.actual - train_totals[row.op] / train_days) ** 2 for row in rows
        )
        assert sum((row.actual - row.forecast) ** 2 for row in rows) <= baseline_sse / 2


def test_intake_forecast_has_no_data_leakage(spark, small):
    tables = dict(open_tables(spark, small))
    train_only_tables = tables | {
        "receipt_doc": tables["receipt_doc"].filter(col("ts") < "2023-02-01")
    }
    full_forecast, train_only_forecast = (
        {row[:2]: row.forecast for row in intake_forecast(spark, source).collect()}
        for source in (tables, train_only_tables)
    )
    assert full_forecast == pytest.approx(train_only_forecast)


def test_branch_segments(spark, source):
    feature_rows = fetch_sql_rows(
        f"SELECT id, {', '.join(MEASURES)} FROM branch", source
    )
    branches = {key: values for key, *values in feature_rows}
    valid_ids = [
        key
        for key, values in branches.items()
        if all(v and 0 < v < math.inf for v in values)
    ]
    rows = {row.id: row for row in branch_segments(spark, source).collect()}
    assert rows.keys() == branches.keys()
    assert all(rows[key][1:] == (None, None) for key in branches.keys() - valid_ids)
    if not valid_ids:
        return

    log_features = np.log([branches[key] for key in valid_ids])
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    labels, segments = np.unique(
        [rows[key].segment for key in valid_ids], return_inverse=True
    )
    centroids = np.array(
        [scaled_features[segments == n].mean(axis=0) for n in range(len(labels))]
    )
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(valid_ids)), segments]
    assert set(labels) <= set(range(6))
    assert [rows[key].distance for key in valid_ids] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert len(valid_ids) < 200 or np.mean(assigned_distances**2) <= 0.6


@pytest.mark.parametrize("count", [1, 7])
def test_identical_branches_form_one_segment(spark, count):
    branches = [{"id": n, **dict.fromkeys(MEASURES, 0.3)} for n in range(count)]
    result_df = branch_segments(spark, {"branch": table(spark, "branch", branches)})
    assert to_multiset(result_df) == to_multiset((n, 0, 0.0) for n in range(count))
