from __future__ import annotations

import math

import numpy as np
import pytest
from depotwise.llm.hnsw import NO_NODE, HnswGraph
from depotwise.llm.neighbours import NeighbourIndex
from tests.llm.corpus import with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors: np.ndarray, query_id: int) -> list[int]:
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return [int(n) for n in np.argsort(distances, kind="stable") if n != query_id][:10]


@pytest.mark.parametrize("clusters", [1, 40])
def test_graph_is_well_formed_and_has_high_recall(clusters):
    rng = np.random.default_rng(clusters)
    centres = 20 * rng.normal(size=(clusters, 24))
    vectors = centres[rng.integers(clusters, size=3000)] + rng.normal(size=(3000, 24))
    graph = HnswGraph.build(vectors, degree=12, beam=48, seed=0)

    assert len(graph.layers) > 2
    for layer in graph.layers:
        assert layer.max() < len(layer)
        for node, row in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in row if neighbour != NO_NODE]
            assert len(set(neighbours) - {node}) == len(neighbours)
    nodes = graph.search(vectors[:300], 11, beam=64)[0]
    assert (
        np.mean(
            [
                n in nodes[q]
                for q in range(300)
                for n in brute_force_neighbours(vectors, q)
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize(("offset", "scale"), [(0, 1e-30), (0, 1e30), (1e9, 1)])
def test_maintains_recall_for_magnitudes_beyond_single_precision(offset, scale):
    vectors = offset + scale * np.random.default_rng(0).normal(size=(1000, 12))
    vectors[-1] *= 1e25
    nodes, squared_distances = HnswGraph.build(
        vectors, degree=12, beam=48, seed=0
    ).search(vectors[:100], 11, 64)
    assert (
        np.mean(
            [
                n in nodes[q]
                for q in range(100)
                for n in brute_force_neighbours(vectors, q)
            ]
        )
        > 0.99
    )
    expected = np.square(vectors[nodes] - vectors[:100, None]).sum(axis=2)
    np.testing.assert_allclose(squared_distances, expected, rtol=1e-12)


def test_maintains_recall_with_one_third_near_duplicates():
    vectors = np.random.default_rng(0).normal(size=(3000, 16))
    vectors[::3] = vectors[0] + 1e-4 * vectors[::3]
    nodes, _ = HnswGraph.build(vectors, degree=16, beam=64, seed=0).search(
        vectors[:300], 11, 96
    )
    assert (
        np.mean(
            [
                n in nodes[q]
                for q in range(300)
                for n in brute_force_neighbours(vectors, q)
            ]
        )
        > 0.97
    )


def test_merges_shards_and_blocks_and_breaks_ties_by_id(spark):
    vectors = (
        np.random.default_rng(0)
        .normal(size=(1500, 16))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    embeddings_df = spark.createDataFrame(
        enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    index = NeighbourIndex.build(embeddings_df, shard_rows=400)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")

    exact_results = sorted(index.search_exactly(queries_df, block_rows=8).collect())
    expected = [
        (q, rank, n)
        for q in range(0, 1500, 50)
        for rank, n in enumerate(brute_force_neighbours(vectors, q), 1)
    ]
    assert [row[:3] for row in exact_results] == expected
    assert index.graphs.count() == 4
    assert index.recall(queries_df) > 0.98


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (4, [3e38, 0.0]),
        (5, [1.0]),
        (None, [1.0, 0.0]),
        *enumerate(
            [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]], 6
        ),
    ]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "shard", "score"
    )
    results = sorted(
        NeighbourIndex.build(embeddings_df).search(embeddings_df).collect()
    )
    assert [tuple(row) for row in results[:3]] == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (1, 3, 4, float(np.float32(3e38))),
    ]
    assert [row.query_id for row in results] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]


def test_empty_input_returns_no_rows(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA) for rows in ([], [(1, [1.0])])
    )
    assert NeighbourIndex.build(empty_df).search(single_row_df).collect() == []
    assert NeighbourIndex.build(single_row_df).search(empty_df).collect() == []
