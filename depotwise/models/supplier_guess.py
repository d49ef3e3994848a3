"""Predict a unit's supplier from its product and serial number.

Suppliers use distinctive serial formats, and each product has few suppliers. The model is a
decision list: every feature value (``clue``) seen in training maps to its most frequent supplier,
and a unit is classified by its highest-confidence rule. Model size depends on the number of feature
values, not on the number of suppliers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    struct,
    zeroifnull,
)

from depotwise.functions.dates import timestamp_ntz_literal
from depotwise.functions.identifiers import clean_serial
from depotwise.operators.joins import lookup_join
from depotwise.settings import TRAIN_UNTIL
from depotwise.sources.supplier_calls import (
    get_complete_supplier_records,
    get_supplier_calls,
)
from depotwise.sources.tables import Source, open_tables
from depotwise.storage import materialize


def labelled_units(calls_df: DataFrame) -> DataFrame:
    """Return the units with exactly one distinct supplier, and when each was first seen."""
    return (
        get_complete_supplier_records(calls_df, "landed_at")
        .groupBy("product_id", lower("sn").alias("serial"))
        .agg(
            F.min("supplier_id").alias("actual_supplier"),
            F.max("supplier_id").alias("other_supplier"),
            F.min("landed_at").alias("first_seen"),
        )
        .filter(col("actual_supplier") == col("other_supplier"))
        .drop("other_supplier")
    )


def fit_supplier_rules(train_df: DataFrame) -> DataFrame:
    """Return the most frequent ``supplier`` and its ``confidence`` per feature value (``clue``)."""
    counts_df = _explode_features(train_df).groupBy("clue", "actual_supplier").count()
    return counts_df.groupBy("clue").agg(
        min_by("actual_supplier", struct(-col("count"), "actual_supplier")).alias(
            "supplier"
        ),
        # Smooth with a pseudocount of one so that a single observation does not get confidence 1.
        (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
    )


def predict_suppliers(units_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add ``predicted_supplier`` to distinct units; it is null only if there are no rules."""
    sort_key = struct(-zeroifnull("confidence"), "supplier")
    return (
        lookup_join(_explode_features(units_df), rules_df, "clue", "left")
        .groupBy(*units_df.columns)
        .agg(min_by("supplier", sort_key).alias("predicted_supplier"))
    )


def supplier_prediction(
    spark: SparkSession, source: Source, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Return actual and predicted suppliers for units first seen on or after ``train_until``.

    The model is trained on the units first seen before that date.
    """
    calls_df = get_supplier_calls(open_tables(spark, source)["landed_object"])
    units_df = materialize(labelled_units(calls_df), "units")
    is_training = col("first_seen") < timestamp_ntz_literal(train_until)
    test_df = units_df.filter(~is_training).drop("first_seen")
    return predict_suppliers(test_df, fit_supplier_rules(units_df.filter(is_training)))


def _explode_features(units_df: DataFrame) -> DataFrame:
    serial = clean_serial(col("serial"))
    product = col("product_id")
    serial_pattern = regexp_replace(serial, r"\d+", "#")
    features = {
        "shape": [serial_pattern],
        "letters": [regexp_extract(serial, r"\p{L}+", 0)],
        "product": [product],
        "product and shape": [product, serial_pattern],
        "any unit": [],
    }
    feature_keys = (concat_ws("|", lit(name), *cols) for name, cols in features.items())
    return units_df.withColumn("clue", explode(array(*feature_keys)))
