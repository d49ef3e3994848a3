"""The production data recipe: corpus tables and settings shared by the reports and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from depotwise.llm.mixing import DataMixture, assign_cyclic_weights, mix_sources
from depotwise.llm.quality import train_quality_classifier
from depotwise.llm.rule_ensemble import RuleEnsemble

# Each rule is (action, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, folder: str | os.PathLike, name: str
) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set for evaluating the quality classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def build_quality_classifier(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    return train_quality_classifier(docs, labels.filter(~is_held_out()))


def build_weighted_mix(docs: DataFrame) -> DataMixture:
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
