"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm never
increases the edge count and halves long paths in each iteration. Each step computes a minimum per
node and joins it back, so high-degree nodes benefit from map-side aggregation and skew join
splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from depotwise.operators.joins import lookup_join
from depotwise.storage import materialize


def find_connected_components(input_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``input_df`` is an edge list with two columns, one per endpoint. Root nodes get no output row.
    """
    endpoint_cols = input_df.columns
    edges_df = input_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges_df = materialize(
        edges_df.filter(col("high") != col("low")).distinct(), "links"
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def group_by_shared_value(
    pairs_df: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Group the members that share a value, directly or transitively.

    Returns ``member_col``, ``root`` (the group's smallest member) and ``size``. Null values do not
    connect members. Each member is linked to the smallest member with the same value rather than
    to all of them, so the edge count never exceeds the number of input pairs.
    """
    distinct_df = pairs_df.select(member_col, value_col).dropna().distinct()
    min_member_df = distinct_df.groupBy(value_col).agg(
        F.min(member_col).alias("_smallest")
    )
    roots_df = find_connected_components(
        lookup_join(distinct_df, min_member_df, value_col).select(
            member_col, "_smallest"
        )
    )

    sizes_df = roots_df.groupBy("root").agg((count("*") + 1).alias("size"))
    members_df = (
        pairs_df.select(member_col)
        .distinct()
        .join(roots_df.withColumnRenamed("node", member_col), member_col, "left")
        .withColumn("root", coalesce("root", member_col))
    )
    return lookup_join(members_df, sizes_df, "root", "left").select(
        member_col, "root", coalesce("size", lit(1)).alias("size")
    )


def _get_min_neighbour(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges_df, _get_min_neighbour(edges_df, "low"), "low", "left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges_df, _get_min_neighbour(edges_df, "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
