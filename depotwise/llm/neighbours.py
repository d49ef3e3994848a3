"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Rows are hash-partitioned into shards, so shards are balanced regardless of the vector distribution.
Every query block is searched against every shard, and the per-shard results are merged. No data is
broadcast or collected to the driver.

Input tables have the columns ``vec_id`` and ``embedding``. A row is ignored if its id is null, or
if its vector is null, all zeros, or has a null or non-finite component. Only vectors of the same
dimension are compared. Duplicate ids are deduplicated, keeping the smallest distance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from depotwise.llm.arrays import to_list_array, concat_aranges
from depotwise.llm.hnsw import NO_NODE, SearchResult, HnswGraph
from depotwise.storage import materialize, scratch_table

SearchFn = Callable[[HnswGraph, np.ndarray], SearchResult]

# A shard's flat array columns. They are followed by ``vectors``, which keeps the input type.
# Duplicate vectors share a node: node ``n`` has the sorted ids ``ids[id_starts[n]:id_starts[n + 1]]``.
_GRAPH_ARRAY_TYPES = {
    "ids": pa.list_(pa.int64()),
    "id_starts": pa.list_(pa.int32()),
    "layer_sizes": pa.list_(pa.int32()),
    "neighbours": pa.list_(pa.int32()),
}
_RESULT_SCHEMA = pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"})
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded HNSW index.

    ``graphs`` has one row of flat arrays per shard and dimension, and can be written to Parquet.
    """

    graphs: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        shard_rows: int = 8192,
        degree: int = 16,
        beam: int = 64,
        seed: int = 0,
    ) -> NeighbourIndex:
        """Index all valid embeddings in shards of about ``shard_rows`` rows.

        Larger shards make searches cheaper but use more memory.
        """
        if degree < 2 or min(shard_rows, beam) < 1:
            raise ValueError("degree must be at least 2, shard_rows and beam positive")

        vector_type = to_arrow_type(embeddings.schema["embedding"].dataType)
        key_types = {"dimension": pa.int32(), "shard": pa.int32()}
        schema = pa.schema({**key_types, **_GRAPH_ARRAY_TYPES, "vectors": vector_type})

        def build_shard_graph(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            unique_vectors, inverse_indices = np.unique(
                _to_matrix(rows), axis=0, return_inverse=True
            )
            permutation = np.random.default_rng(seed).permutation(len(unique_vectors))
            nodes = np.argsort(permutation)[inverse_indices.ravel()]
            graph = HnswGraph.build(unique_vectors[permutation], degree, beam, seed)
            ids = rows["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]
            id_starts = np.append(0, np.cumsum(np.bincount(nodes)))
            arrays = (
                ids,
                id_starts,
                graph.layer_sizes,
                graph.neighbours,
                graph.vectors.ravel(),
            )
            columns = [
                *([part.as_py()] for part in key),
                *(to_list_array(a, [0]) for a in arrays),
            ]
            return pa.table(columns, schema=schema)

        with scratch_table(_filter_valid_embeddings(embeddings), "vectors") as vectors:
            sharded, num_shards = _assign_groups(vectors, "shard", shard_rows)
            shards = _repartition_groups(sharded, num_shards, *key_types).groupBy(
                *key_types
            )
            return cls(
                materialize(
                    shards.applyInArrow(build_shard_graph, from_arrow_schema(schema)),
                    "graphs",
                )
            )

    def search(
        self, queries: DataFrame, k: int = 10, beam: int = 96, block_rows: int = 8192
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, excluding its own id.

        The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact
        distance in double precision. Ties are broken by the smaller id. A wider ``beam`` improves
        recall.
        """
        return self._merged(
            queries, k, block_rows, lambda g, points: g.search(points, k + 1, beam)
        )

    def search_exactly(
        self, queries: DataFrame, k: int = 10, block_rows: int = 8192
    ) -> DataFrame:
        """Like :meth:`search`, but run an exact brute-force scan over all vectors."""

        def brute_force_search(graph: HnswGraph, points: np.ndarray) -> SearchResult:
            results = []
            for point in points:
                distances = np.square(graph.vectors - point).sum(axis=1)
                nodes = np.argsort(distances)[: k + 1].copy()
                results.append((nodes, distances[nodes]))
            return tuple(np.array(values) for values in zip(*results, strict=True))

        return self._merged(queries, k, block_rows, brute_force_search)

    def recall(self, queries: DataFrame, k: int = 10, beam: int = 96) -> float:
        """Return the recall@k of :meth:`search`, or 1 if there are no true neighbours."""
        retrieved = self.search(queries, k, beam).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        ground_truth = self.search_exactly(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]

    def _merged(
        self, queries: DataFrame, k: int, block_rows: int, search_fn: SearchFn
    ) -> DataFrame:
        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard) or not len(block):
                return _RESULT_SCHEMA.empty_table()
            arrays = (
                shard[name][0].values.to_numpy()
                for name in (*_GRAPH_ARRAY_TYPES, "vectors")
            )
            ids, id_starts, *adjacency_arrays, vectors = arrays
            points = _to_matrix(block)
            graph = HnswGraph(
                vectors.astype(np.float64).reshape(-1, points.shape[1]),
                *adjacency_arrays,
            )
            nodes, squared_distances = search_fn(graph, points)
            query_idx, rank_idx = np.nonzero(nodes != NO_NODE)
            # Only the first k + 1 ids of a node can make the top k.
            id_counts = np.minimum(
                np.diff(id_starts)[nodes[query_idx, rank_idx]], k + 1
            )
            columns = [
                np.repeat(block["vec_id"].to_numpy()[query_idx], id_counts),
                ids[
                    np.repeat(id_starts[nodes[query_idx, rank_idx]], id_counts)
                    + concat_aranges(id_counts)
                ],
                np.repeat(np.sqrt(squared_distances[query_idx, rank_idx]), id_counts),
            ]
            return pa.table(columns, schema=_RESULT_SCHEMA)

        max_shard = self.graphs.agg(zeroifnull(F.max("shard"))).first()[0]
        query_blocks, num_blocks = _assign_groups(
            _filter_valid_embeddings(queries), "block", block_rows
        )
        group_keys = ("dimension", "shard", "block")
        graphs = self.graphs.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        query_blocks = query_blocks.withColumn(
            "shard", explode(sequence(lit(0), lit(max_shard)))
        )
        num_groups = (max_shard + 1) * num_blocks
        graphs = _repartition_groups(graphs, num_groups, *group_keys)
        query_blocks = _repartition_groups(query_blocks, num_groups, *group_keys)
        shard_results = (
            graphs.groupBy(*group_keys)
            .cogroup(query_blocks.groupBy(*group_keys))
            .applyInArrow(search_shard, from_arrow_schema(_RESULT_SCHEMA))
        )
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            shard_results.where(col("vec_id") != col("query_id"))
            .groupBy("query_id", "vec_id")
            .agg(F.min("score").alias("score"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        embeddings.select(
            col("vec_id").cast("bigint"), vector, size(vector).alias("dimension")
        )
        .where(
            col("vec_id").isNotNull()
            & is_finite
            & exists(vector, lambda value: value != 0)
        )
        .distinct()
    )


def _assign_groups(
    vectors: DataFrame, group_col: str, rows_per_group: int
) -> tuple[DataFrame, int]:
    """Hash vectors into groups of about ``rows_per_group`` rows.

    Returns the vectors with their group id in ``group_col``, and the number of groups.
    """
    num_groups = max(1, -(-vectors.count() // rows_per_group))
    group_id = pmod(xxhash64("vec_id", "embedding"), lit(num_groups)).cast("int")
    return vectors.withColumn(group_col, group_id), num_groups


def _repartition_groups(df: DataFrame, num_groups: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that Spark does not coalesce small but compute-heavy groups."""
    num_partitions = max(
        num_groups, 4 * df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(min(num_partitions, _MAX_TASKS), *keys)


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)
