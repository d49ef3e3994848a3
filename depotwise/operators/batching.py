"""Split distinct keys into nearly full batches without a single-partition window."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, floor, lit, pmod, row_number, xxhash64

from depotwise.storage import materialize_with_metric

# Only the last batch of a bucket can be partial, so at most one in this many batches is.
_BATCHES_PER_BUCKET = 50


def assign_batch_ids(keys_df: DataFrame, batch_size: int) -> DataFrame:
    """Deduplicate ``keys_df`` and add a ``batch_id``, with at most ``batch_size`` rows per batch.

    Keys are hashed into buckets of a fixed expected size and numbered within each bucket, so more
    keys produce more buckets rather than larger ones. The IDs are nearly consecutive and depend
    only on the keys, not on the input partitioning.
    """
    if batch_size < 1:
        raise ValueError(f"a batch cannot hold {batch_size} keys")
    distinct_df, num_keys = materialize_with_metric(
        keys_df.distinct(), count("*"), "keys"
    )
    num_buckets = max(1, math.ceil(num_keys / (batch_size * _BATCHES_PER_BUCKET)))
    bucket = pmod(xxhash64(*keys_df.columns), lit(num_buckets))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*keys_df.columns)) - 1
    )
    return distinct_df.withColumn(
        "batch_id", floor(row_index / batch_size) * num_buckets + bucket
    )
