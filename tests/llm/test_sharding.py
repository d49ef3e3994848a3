from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, size
from depotwise.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.compare import to_multiset
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    assert_no_python_udfs,
    with_clashing_columns,
)


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_fisher_yates_positions_match_in_place_swaps(spark):
    rng = random.Random(0)
    cases = [[rng.randint(0, i) for i in range(n)] for n in (*range(1, 40), 500)]
    cases += [[0] * 33, list(range(33)), [0, *range(32)], [0, *range(31)]]
    draws_df = spark.createDataFrame([(case,) for case in cases], "draws array<int>")
    positions_col = fisher_yates(size("draws"), lambda step: col("draws")[step])
    for case, positions in draws_df.select("draws", positions_col).collect():
        order = list(range(len(case)))
        for i, j in enumerate(case):
            order[i], order[j] = order[j], order[i]
        assert [order[position] for position in positions] == list(range(len(case)))


def test_shuffle_is_random_and_depends_only_on_rows_and_seed(spark):
    def collect_assignments(df, seed):
        return sorted(shuffle_into_shards(df, 7, seed, bucket_bytes=50_000).collect())

    df = spark.range(3000)
    seed1_rows = collect_assignments(df, 1)
    seed2_rows = collect_assignments(df, 2)
    assert_shards_balanced_and_contiguous(seed1_rows, 7)
    assert collect_assignments(df.repartition(3), 1) == seed1_rows
    columns = np.hstack([seed1_rows, np.array(seed2_rows)[:, 1:]])
    assert np.abs(np.corrcoef(columns.T) - np.eye(5)).max() < 0.08


def test_spreads_duplicates_across_shards_and_preserves_edge_case_values(spark):
    timestamps = [datetime(2023, 1, 1, microsecond=n) for n in (1, 2)]
    rows = [(1, "copy", None)] * 400 + [(n, str(n), None) for n in range(400)]
    rows += [(None, None, None), (None, "", None), (2, "x" * 2_000_000, None)]
    rows += [(3, "a", timestamp) for timestamp in timestamps]
    input_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, seen timestamp_ntz"
    )
    input_df = with_clashing_columns(input_df, "shard").withColumn(
        "tags", expr("map(1, 2)")
    )
    sharded_df = shuffle_into_shards(input_df, 4, bucket_bytes=100_000)

    result = sharded_df.collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(rows)
    assert_shards_balanced_and_contiguous(result, 4)
    assert_clashing_columns_kept(result)
    assert_no_python_udfs(sharded_df)
    assert (
        max(Counter(row.shard for row in result if row.text == "copy").values()) < 130
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    sharded_df = shuffle_into_shards(spark.range(count))
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert sorted(row.id for row in written_rows) == list(range(count))
    assert_shards_balanced_and_contiguous(written_rows, 8)
    assert len(list(tmp_path.glob("shards/shard=*"))) == count
