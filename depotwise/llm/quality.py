"""Document quality scoring with a rule ensemble trained on labelled examples.

The only features are text statistics. Print a trained classifier to list its rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct

from depotwise.llm.columns import hash_sample, text_bytes
from depotwise.llm.rule_ensemble import RuleEnsemble
from depotwise.llm.text_statistics import STATISTIC_NAMES, text_statistics
from depotwise.storage import scratch_table

DEFAULT_QUALITY_THRESHOLD = 0.7


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000, seed: int = 0
) -> RuleEnsemble:
    """Train a binary classifier for ``labels.quality`` on at most ``max_examples`` documents.

    Documents are sampled by hash, and only their statistics are collected to the driver. Labels
    that are null or have no matching document are ignored, and identical examples are deduplicated.
    If there are no labels, every score is 0.5.
    """
    valid_labels = labels.select(
        "doc_id", (col("quality") == 1).cast("double").alias("label")
    ).dropna()
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = broadcast(hash_sample(matched_labels, max_examples, seed))
    labelled_features = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("label", text_statistics(text_bytes()).alias("statistics"))
        .select("label", "statistics.*")
    )
    # Duplicate ids can fan out in the join, so apply the sample limit again.
    with scratch_table(labelled_features.distinct(), "examples") as stored:
        examples = hash_sample(stored, max_examples, seed).toArrow()
    features = {name: examples[name].to_numpy() for name in STATISTIC_NAMES}
    return RuleEnsemble.fit(features, examples["label"].to_numpy(), seed=seed)


def score_quality(docs: DataFrame, classifier: RuleEnsemble) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, without a shuffle.

    Each row is scored independently on its full text. Null texts are scored as empty strings.
    """
    with_features = docs.withColumn("score", text_statistics(text_bytes()))
    return with_features.withColumn("score", classifier.probability(col("score")))


def drop_low_quality(
    docs: DataFrame,
    classifier: RuleEnsemble,
    min_score: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), classifier)
    return scored.filter(col("score") >= min_score).select("row.*")
