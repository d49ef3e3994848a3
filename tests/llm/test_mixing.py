from __future__ import annotations

from collections import Counter

import pytest
from depotwise.llm.mixing import assign_cyclic_weights, mix_sources
from tests.compare import to_multiset
from tests.llm.corpus import assert_clashing_columns_kept, prose, with_clashing_columns

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def redistribute_excess(sizes: dict, weights: dict, budget: float) -> dict:
    """Iteratively cap each target at three epochs and redistribute the excess by weight."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def make_weights_df(spark, weights):
    return spark.createDataFrame(weights, "source string, weight double")


def test_every_prefix_is_proportional_and_capped_excess_is_redistributed(spark):
    doc_counts = {"hot": 300, "small": 4, "middle": 45, None: 51}
    weights = {"hot": 1.0, "small": 5.0, "middle": 2.0, None: 1.0}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = spark.createDataFrame(
        [(n, prose(10, n), s) for n, s in enumerate(sources)], SOURCED_DOCUMENTS_SCHEMA
    )
    mix = mix_sources(docs_df, make_weights_df(spark, weights.items()))

    targets = {"hot": 1265, "small": 120, "middle": 1350, None: 1265}
    assert {row.source: row.target for row in mix.usage().collect()} == pytest.approx(
        targets
    )
    sampled_rows = sorted(mix.documents().collect())
    assert [row.position for row in sampled_rows] == list(range(400))
    sampled_counts = Counter()
    for position, epoch, document in sampled_rows:
        assert epoch == sampled_counts[document.source] // doc_counts[document.source]
        sampled_counts[document.source] += 1
        assert all(
            abs(sampled_counts[s] - (position + 1) * t / 4000) < 2
            for s, t in targets.items()
        )
    hot_doc_ids = [
        row.document.doc_id for row in sampled_rows if row.document.source == "hot"
    ]
    assert hot_doc_ids != sorted(hot_doc_ids)

    repartitioned_mix = mix_sources(
        docs_df.repartition(5), make_weights_df(spark, weights.items())
    )
    assert sorted(repartitioned_mix.documents().collect()) == sampled_rows


def test_handles_edge_case_rows_and_clashing_columns(spark):
    long_text = prose(50_000, 0)
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, long_text, "x"),
        (2, None, "x"),
        (3, " \t", "wordless"),
        (4, "c", "unweighted"),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, SOURCED_DOCUMENTS_SCHEMA), "epoch", "document"
    )
    weights_df = make_weights_df(
        spark, [("x", 1.0), ("wordless", 1.0), ("absent", 9.0), ("x", None)]
    )
    mix = mix_sources(docs_df, weights_df, budget=10**9, max_epochs=2)
    assert to_multiset(
        mix.usage().select("doc_id", "size", "target", "taken")
    ) == to_multiset(
        [
            *[(1, 2, 100_008, 4)] * 2,
            (None, 50_000, 100_008, 100_000),
            (2, 0, 100_008, 0),
            (3, 0, 0, 0),
            (4, 1, 0, 0),
        ]
    )
    mixed_rows = mix.documents().select("document.*").collect()
    assert to_multiset(row[:3] for row in mixed_rows) == to_multiset(rows[:3] * 2)
    assert_clashing_columns_kept(mixed_rows)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = spark.createDataFrame(
        [(s,) for s in (None, "é", "b", "B", "", "b")], "source string"
    )
    expected = [("", 5), ("B", 2), ("b", 1), ("é", 5), (None, 2)]
    assert to_multiset(assign_cyclic_weights(docs_df, (5, 2, 1))) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = spark.createDataFrame([], SOURCED_DOCUMENTS_SCHEMA)
    assert (
        mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).usage().collect()
        == []
    )
