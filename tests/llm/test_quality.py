from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, struct, when

from depotwise.llm import recipe
from depotwise.llm.arrays import sigmoid
from depotwise.llm.quality import (
    drop_low_quality,
    score_quality,
    train_quality_classifier,
)
from depotwise.llm.rule_ensemble import RuleEnsemble, evaluate_rule
from depotwise.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_clashing_columns_kept,
    make_documents_df,
    prose,
    read_table_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_match_hand_computed_values():
    values = compute_text_statistics(b"Go go 12.\n\nfive!!!\n#")
    assert dict(zip(STATISTIC_NAMES, values, strict=True)) == pytest.approx(
        {
            "upper_share": 1 / 20,
            "digit_share": 2 / 20,
            "space_share": 5 / 20,
            "punctuation_share": 1 / 20,
            "symbol_share": 4 / 20,
            "words": 5,
            "bytes_per_word": 3,
            "short_word_share": 4 / 5,
            "distinct_word_share": 4 / 5,
            "top_word_share": 2 / 5,
            "doubled_word_share": 1 / 5,
            "words_per_line": 5 / 3,
            "distinct_line_share": 1,
            "finished_line_share": 2 / 3,
        }
    )
    assert compute_text_statistics(b"") == (0,) * len(STATISTIC_NAMES)


def test_ensemble_learns_noisy_conjunction_with_few_rules_and_compiles_to_spark(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 4000)), strict=True))
    true_labels = (features["a"] > 0.3) & (features["b"] <= 0.6)
    noisy_labels = (true_labels ^ (rng.random(4000) < 0.05)).astype(float)
    ensemble = RuleEnsemble.fit(
        {k: v[:3000] for k, v in features.items()}, noisy_labels[:3000]
    )

    terms = (
        weight * evaluate_rule(rule, features)
        for rule, weight in ensemble.weights.items()
    )
    scores = sigmoid(ensemble.intercept + sum(terms))
    assert ((scores > 0.5) == true_labels)[3000:].mean() > 0.98
    assert len(ensemble.weights) < 60
    assert all(f"{name} " in str(ensemble).splitlines()[1] for name in "ab")

    features_df = spark.createDataFrame(
        np.column_stack(list(features.values())).tolist(), list(features)
    )
    spark_scores = features_df.select(ensemble.probability(struct(*features))).collect()
    assert [row[0] for row in spark_scores] == pytest.approx(scores)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    good_texts = [prose(40, n) for n in range(40)]
    spam_texts = ["$$$ " * n for n in range(40)]
    rows = [
        *enumerate(good_texts + spam_texts),
        (0, good_texts[0]),
        (None, prose(40, "new") * 5000),
        (80, None),
    ]
    labels = [
        *((n, int(n < 40)) for n in range(80)),
        (0, 1),
        (80, None),
        (None, 0),
        (99, 0),
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "label"
    )
    classifier = train_quality_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    scored_rows = score_quality(docs, classifier).collect()
    assert_clashing_columns_kept(scored_rows)
    score_by_text = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert score_by_text[None] == score_by_text[""]
    assert all(0 <= score <= 1 for score in score_by_text.values())

    filtered_df = drop_low_quality(docs, classifier)
    assert filtered_df.schema.simpleString() == docs.schema.simpleString()
    assert {row.doc_id for row in filtered_df.collect()} - {None} == set(range(40))
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1)], 0.75), ([(0, 0)], 0.25)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, ["a", None])
    classifier = train_quality_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored_rows = score_quality(docs, classifier).collect()
    assert [row.score for row in scored_rows] == pytest.approx([score] * 2)
    assert score_quality(make_documents_df(spark, []), classifier).collect() == []


def test_classifier_is_independent_of_held_out_labels_and_partitioning(spark, small):
    docs, labels = (
        recipe.read_corpus_table(spark, small, name) for name in ("documents", "labels")
    )
    flipped_quality = when(recipe.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    retrained = recipe.build_quality_classifier(
        docs.repartition(3), labels.withColumn("quality", flipped_quality)
    )
    assert recipe.build_quality_classifier(docs, labels) == retrained


def test_keeps_high_quality_text_regardless_of_length(spark, small):
    good_ids = {
        row["doc_id"] for row in read_table_rows(small, "labels") if row["quality"]
    }
    texts = [
        doc["text"]
        for doc in read_table_rows(small, "documents")
        if doc["doc_id"] in good_ids
    ]
    tables = (
        recipe.read_corpus_table(spark, small, name) for name in ("documents", "labels")
    )
    concatenated_df = make_documents_df(
        spark, ["\n".join(texts[:count]) for count in (1, 20, len(texts))]
    )
    assert (
        drop_low_quality(
            concatenated_df, recipe.build_quality_classifier(*tables)
        ).count()
        == 3
    )
