"""Predict the number of days between an item's assessment and its approval.

Delays vary multiplicatively across product categories and branches, and mistyped document dates
produce outliers of decades. The model is therefore additive in log delay and based on medians: each
feature is fitted in turn to the median residual of the previous ones. It is stored as a table of
(``feature``, ``level``, ``effect``), and unseen levels have zero effect. The intercept, which is
the median over all items, is stored in the table's ``notes`` metadata.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log,
    log1p,
    lower,
    percentile_approx,
    regexp_substr,
    zeroifnull,
)

from depotwise.functions.dates import calendar_days_between, timestamp_ntz_literal
from depotwise.operators.joins import lookup_join
from depotwise.plans.items import first_approvals, get_posted_lines, get_product_catalog
from depotwise.settings import TRAIN_UNTIL
from depotwise.sinks.table import StoredTable
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, materialize, create_scratch_folder

# Shrinkage prior per feature, in fitting order: the item count at which a level's effect is half
# its median residual. This keeps rare levels close to the prediction of the earlier features.
_PRIOR_COUNTS = {"kind": 1, "branch": 5, "price": 10}

_MODEL_SCHEMA = "feature string, level string, effect double"


def assessed_items(tables: Tables) -> DataFrame:
    """Return one row per assessed item with its features and, if approved, its delay.

    To avoid target leakage, no feature depends on a period, a status or a document.
    """
    stock_df = (
        tables["stock"]
        .groupBy("item_key")
        .agg(
            *(F.max(name).alias(name) for name in ("product_id", "branch_id", "amount"))
        )
    )
    items_df = first_approvals(get_posted_lines(tables)).join(
        stock_df, "item_key", "left"
    )
    # The first word of a product name is its category.
    category = lower(regexp_substr("product", lit(r"\p{L}+")))
    return lookup_join(
        items_df, get_product_catalog(tables), "product_id", "left"
    ).select(
        "item_key",
        "assessed",
        "approved",
        calendar_days_between(col("assessed"), col("approved")).alias("actual_days"),
        coalesce(category, lit("")).alias("kind"),
        coalesce("branch_id", lit("")).alias("branch"),
        concat_ws(":", category, floor(log("amount"))).alias("price"),
    )


def fit_delay_model(train_df: DataFrame, location: Folder) -> None:
    """Fit the model on items with ``actual_days`` and overwrite the model at ``location``."""
    log_days = log1p("actual_days")
    item_count = count("*")
    intercept = train_df.agg(zeroifnull(_approx_median(log_days))).first()[0]
    staging_table = StoredTable(
        create_scratch_folder(location.spark, "delay_model"), _MODEL_SCHEMA
    )
    fitted_features: list[str] = []
    for feature, prior_count in _PRIOR_COUNTS.items():
        effect = (
            _approx_median(log_days - col("score"))
            * item_count
            / (item_count + prior_count)
        )
        staging_table.append(
            _with_score(train_df, intercept, staging_table.read(), fitted_features)
            .groupBy(col(feature).alias("level"))
            .agg(lit(feature).alias("feature"), effect.alias("effect"))
        )
        fitted_features.append(feature)
    StoredTable(location, _MODEL_SCHEMA).replace(
        staging_table.read(), overall=intercept
    )


def predict_delays(items_df: DataFrame, location: Folder) -> DataFrame:
    """Add ``predicted_days`` using the model stored at ``location``."""
    model_table = StoredTable(location)
    scored_df = _with_score(
        items_df, model_table.notes["overall"], model_table.read(), list(_PRIOR_COUNTS)
    )
    predicted_days = greatest(expm1("score"), lit(0.0))
    return scored_df.select(*items_df.columns, predicted_days.alias("predicted_days"))


def approval_delay_model(
    spark: SparkSession, source: Source, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Return actual and predicted delays for items assessed on or after ``train_until``.

    The model is trained on the items approved before that date.
    """
    cutoff = timestamp_ntz_literal(train_until)
    items_df = materialize(assessed_items(open_tables(spark, source)), "assessed_items")
    location = create_scratch_folder(spark, "approval_delay_model")
    fit_delay_model(items_df.filter(col("approved") < cutoff), location)
    predictions_df = predict_delays(
        items_df.filter(col("assessed") >= cutoff), location
    )
    return predictions_df.select(
        "item_key", "assessed", "actual_days", "predicted_days"
    )


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5, accuracy=1000)


def _with_score(
    items_df: DataFrame, intercept: float, model_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    scored_df = items_df.withColumn("score", lit(intercept))
    for feature in features:
        effects_df = model_df.filter(col("feature") == feature)
        effects_df = effects_df.select(col("level").alias(feature), "effect")
        scored_df = (
            lookup_join(scored_df, effects_df, feature, "left")
            .withColumn("score", col("score") + zeroifnull("effect"))
            .drop("effect")
        )
    return scored_df
