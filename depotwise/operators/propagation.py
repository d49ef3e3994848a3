"""Label propagation between members that share a group."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from depotwise.operators.joins import lookup_join, union_all
from depotwise.storage import materialize_with_metric


def propagate_labels(memberships_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Propagate labels iteratively until a step labels no new members.

    ``memberships_df`` holds (``member``, ``group``), with a null group for ungrouped members.
    ``seeds_df`` holds one (``member``, ``label``) per member labelled at step 0. In each step, a
    group takes the most common label of its labelled members, and an unlabelled member takes the
    label of its groups. Ties are broken by the smallest label. Returns ``member``, ``label`` and
    ``step``; the last two are null for unreachable members.

    Once a group has a labelled member, its remaining members are all labelled in the next step.
    Only the frontier (the most recently labelled members) therefore needs to vote, and each step
    carries forward only the unlabelled members.
    """
    unlabelled_df = memberships_df.select("member", "group").distinct()
    frontier_df = seeds_df.select("member", "label")
    result_dfs = []
    for step in count():
        state_df, labelled_count = materialize_with_metric(
            lookup_join(unlabelled_df, frontier_df, "member", "left"),
            F.count("label"),
            "labels",
        )
        if not labelled_count:
            result_dfs.append(state_df.withColumn("step", lit(None).cast("int")))
            break
        labelled_df = state_df.filter(col("label").isNotNull())
        result_dfs.append(labelled_df.withColumn("step", lit(step)))
        unlabelled_df = state_df.filter(col("label").isNull()).drop("label")
        frontier_df = (
            lookup_join(unlabelled_df, _get_majority_labels(labelled_df), "group")
            .groupBy("member")
            .agg(F.min("label").alias("label"))
        )
    return union_all(result_dfs).select("member", "label", "step").distinct()


def _get_majority_labels(labelled_df: DataFrame) -> DataFrame:
    label_counts_df = labelled_df.groupBy("group", "label").count()
    majority_label = min_by("label", struct(-col("count"), "label"))
    return label_counts_df.groupBy("group").agg(majority_label.alias("label"))
