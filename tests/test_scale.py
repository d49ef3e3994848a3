"""Tests for the physical plan properties the jobs need to scale on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    sha1,
    spark_partition_id,
    when,
)

from depotwise.operators.joins import lookup_join, many_to_many_join, deduplicate_by_key
from depotwise.operators.running import count_before, with_running_aggregates
from depotwise.plans import (
    ageing,
    branches,
    estimates,
    fact_audits,
    landed_audits,
    lateness,
    serials,
    source_audits,
    sql_datasets,
    stock_audits,
    suppliers,
    workflow,
)
from depotwise.plans.defect_fact import (
    step_lines,
    get_stock_in_scope,
    aggregate_storehouse_balances,
)
from depotwise.plans.items import get_headers_for_lines, item_status
from depotwise.settings import CENTRAL_DEPOT
from depotwise.sources.tables import open_tables
from depotwise.streaming.latest_step import LatestStepJob
from tests.compare import is_report

MODULES = (
    ageing,
    branches,
    estimates,
    fact_audits,
    landed_audits,
    lateness,
    serials,
    source_audits,
    sql_datasets,
    stock_audits,
    suppliers,
    workflow,
)
REPORTS = [
    member
    for module in MODULES
    for member in vars(module).values()
    if is_report(member)
]

# These settings make Spark plan small test tables as if they were very large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(configure, capsys):
    configure(LARGE_SCALE_CONF)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), sha1(F.hex("id")).alias("text")
    )


@pytest.mark.parametrize("report", REPORTS)
def test_reports_use_only_equi_joins_and_no_python_udfs(
    spark, awkward, plan_of, report
):
    plan = plan_of(report(spark, awkward))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    plan_of, skewed
):
    min_text_df = skewed.groupBy("key").agg(F.min("text").alias("first"))

    def uses_skew_join(joined_df: DataFrame) -> bool:
        second_min_df = (
            joined_df.where("text > first").groupBy("key").agg(F.min("text"))
        )
        second_min_df.collect()
        return "skew=true" in plan_of(second_min_df)

    assert uses_skew_join(lookup_join(skewed, min_text_df, "key"))
    assert not uses_skew_join(skewed.join(min_text_df, "key"))


def test_many_to_many_join_spreads_key_skewed_on_both_sides_across_partitions(spark):
    key = greatest(col("id") - 2999, lit(0)).alias("key")
    left_df, right_df = (
        spark.range(3010).select(key, col("id").alias(name)) for name in "ab"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert sum(row[1] for row in partition_counts) == 3000 * 3000 + 10
    assert max(row[1] for row in partition_counts) < 3000 * 3000 / 2


def test_deduplicate_by_key_shuffles_only_duplicated_keys(spark, capsys):
    keys_df = spark.range(1003).select((col("id") % 1000).alias("key"))
    deduplicated_df = deduplicate_by_key(
        keys_df.withColumn("body", sha1(F.hex("key"))), "key"
    )
    assert deduplicated_df.count() == 1000
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )


def test_running_aggregate_spreads_skewed_key_across_partitions(configure, skewed):
    configure(LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "64"})
    numbered_df = with_running_aggregates(
        skewed, ["key"], ["text"], earlier=count_before()
    )
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("earlier"))
        .collect()
    )
    assert max(row[2] for row in partition_stats) == 19_999
    assert max(row[1] for row in partition_stats) < 6_000


def test_defect_fact_pushes_down_filters_prunes_columns_and_forces_no_broadcast(
    spark, small, plan_of
):
    tables = open_tables(spark, small)
    balances_plan = plan_of(
        aggregate_storehouse_balances(get_stock_in_scope(tables, CENTRAL_DEPOT), tables)
    )
    assert f"EqualTo(branch_id,{CENTRAL_DEPOT.branch_id})" in balances_plan
    assert "EqualTo(period,3999-11-01" in balances_plan

    documents_plan = plan_of(step_lines(tables))
    assert "In(op, [approve,assess])" in documents_plan
    assert not re.search(
        "lot_id|loaded_at|Broadcast|Window", balances_plan + documents_plan
    )


def test_item_status_prunes_serial_column_when_unused(spark, small, plan_of):
    status_df = item_status(open_tables(spark, small))
    assert "sn:string" in plan_of(status_df)
    assert "sn:string" not in plan_of(status_df.drop("serial"))


def test_oldest_items_per_branch_applies_group_limit_before_shuffle(
    spark, small, plan_of
):
    plan = plan_of(ageing.oldest_items_per_branch(spark, small))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_latest_step_applies_group_limit_before_single_shuffle(folder, plan_of):
    plan = plan_of(LatestStepJob(folder).result())
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_headers_for_few_lines_are_filtered_by_broadcast_join_before_shuffle(
    spark, small, capsys
):
    tables = open_tables(spark, small)
    get_headers_for_lines(tables["defect_line"], tables["defect_doc"]).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
