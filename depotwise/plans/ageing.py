"""Stock ageing (time in the current status) and stock movement reports across all branches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    grouping,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from depotwise.functions.dates import truncate_to_month, timestamp_ntz_literal
from depotwise.functions.numbers import total
from depotwise.operators.joins import lookup_join
from depotwise.operators.running import max_before, with_running_aggregates
from depotwise.plans.branches import decode_branches
from depotwise.plans.items import (
    get_current_stock,
    days_in_status,
    holdings,
    item_status,
    get_product_catalog,
    get_step_events,
    nullify_steps_before_receipt,
)
from depotwise.settings import CURRENT_PERIOD, OVERDUE_DAYS, REPORT_DATE
from depotwise.sources.tables import Source, Tables, open_tables

# Inclusive upper bound of each age bucket, in days. The final, open-ended bucket is not listed.
_AGE_BUCKETS = {"0-7": 7, "8-30": 30, "31-90": 90}
_STEPS = ("received", "assessed", "approved")


def get_holdings_with_age(tables: Tables, today: date = REPORT_DATE) -> DataFrame:
    """Return each current holding with its balance (no fan-out), step times and ``age_days``."""
    # An item has at most one holding per branch, so this join can reuse the status partitioning.
    holdings_df = holdings(get_current_stock(tables)).join(
        item_status(tables), "item_key", "left"
    )
    age = days_in_status(lit(today)).alias("age_days")
    return holdings_df.select(
        "branch_id", "item_key", "product_id", "serial", "qty", "amount", *_STEPS, age
    )


def is_overdue() -> Column:
    return col("age_days") > OVERDUE_DAYS


def age_bucket(age: Column) -> Column:
    bucket_cases = (when(age <= limit, label) for label, limit in _AGE_BUCKETS.items())
    return coalesce(*bucket_cases, when(age.isNull(), "unknown").otherwise("91+"))


def build_historical_age_profile(
    tables: Tables, period_filter: Column | None = None
) -> DataFrame:
    """Return point-in-time holding counts and amounts per past ``period``, branch and age bucket.

    This is an as-of join: holdings and document events are unioned into one timeline per item,
    and each holding takes the latest step times that precede it. This avoids joining each holding
    to every event of its item. ``period_filter`` is an optional condition on ``period``.
    """
    stock_df = tables["stock"].filter(
        col("period") < timestamp_ntz_literal(CURRENT_PERIOD)
    )
    holdings_df = holdings(
        stock_df if period_filter is None else stock_df.filter(period_filter), "period"
    ).select(
        "item_key",
        col("period").alias("time"),
        lit(True).alias("held"),
        "branch_id",
        "amount",
    )
    events_df = (
        get_step_events(tables)
        .select("item_key", coalesce(*_STEPS).alias("time"), *_STEPS)
        .distinct()
    )
    # Sort holdings before events with the same timestamp, so that those events are excluded.
    timeline_df = holdings_df.unionByName(
        events_df, allowMissingColumns=True
    ).withColumn("is_event", col("held").isNull())
    as_of_df = with_running_aggregates(
        timeline_df,
        ["item_key"],
        ["time", "is_event", "branch_id"],
        **{step: max_before(col(step)) for step in _STEPS},
    )
    return (
        nullify_steps_before_receipt(as_of_df.filter("held"))
        .groupBy(
            col("time").alias("period"),
            "branch_id",
            age_bucket(days_in_status(col("time"))).alias("bucket"),
        )
        .agg(count("*").alias("holdings"), total("amount").alias("amount"))
    )


def ageing_by_territory(
    spark: SparkSession, source: Source, today: date = REPORT_DATE
) -> DataFrame:
    """Roll up the value and age of stock on hand by district, by division and in total.

    If a GUID maps to several branches or a territory has several parents, the smallest ids are
    used, so every holding is counted once per level.
    """
    tables = open_tables(spark, source)
    territory_parents_df = (
        tables["territory"]
        .dropna(subset=["id2", "id3"])
        .groupBy(col("id4").alias("territory_id"))
        .agg(F.min(struct("id2", "id3")).alias("parent"))
    )
    branch_territories_df = (
        decode_branches(tables)
        .groupBy("branch_id")
        .agg(min_by("territory_id", "id").alias("territory_id"))
    )
    hierarchy_df = lookup_join(
        branch_territories_df, territory_parents_df, "territory_id"
    ).select("branch_id", "parent.*")

    metrics = {
        "holdings": count("*"),
        "amount": total("amount"),
        "overdue": count_if(is_overdue()),
        "overdue_amount": total(when(is_overdue(), col("amount"))),
    }
    branch_totals_df = (
        get_holdings_with_age(tables, today)
        .groupBy("branch_id")
        .agg(
            *(value.alias(name) for name, value in metrics.items()),
            F.sum("age_days").alias("age_sum"),
            count("age_days").alias("aged"),
        )
    )
    level = when(grouping("id2") == 1, "total").when(grouping("id3") == 1, "division")
    return (
        branch_totals_df.join(hierarchy_df, "branch_id", "left")
        .rollup("id2", "id3")
        .agg(
            level.otherwise("district").alias("level"),
            *(F.sum(name).alias(name) for name in metrics),
            try_divide(F.sum("age_sum"), F.sum("aged")).alias("mean_age"),
        )
        .select("level", "id2", "id3", *metrics, "mean_age")
    )


def oldest_items_per_branch(
    spark: SparkSession, source: Source, today: date = REPORT_DATE, top: int = 10
) -> DataFrame:
    """Return each branch's ``top`` items with the longest time in their current status."""
    tables = open_tables(spark, source)
    age_window = Window.partitionBy("branch_id").orderBy(
        desc("age_days"), desc_nulls_last("amount"), "item_key"
    )
    # Spark also applies the rank limit before the shuffle, so a large branch does not cause skew.
    top_items_df = (
        get_holdings_with_age(tables, today)
        .dropna(subset=["branch_id", "age_days"])
        .withColumn("place", row_number().over(age_window))
        .filter(col("place") <= top)
    )
    return lookup_join(
        top_items_df, get_product_catalog(tables), "product_id", "left"
    ).select("branch_id", "place", "item_key", "product", "age_days", "amount")


def monthly_stock_movement(
    spark: SparkSession,
    source: Source,
    first_month: date = date(2021, 4, 1),
    last_month: date = date(2023, 2, 1),
) -> DataFrame:
    """Return opening and closing balances, arrivals and departures per branch and month."""
    period, day = col("period"), col("day")
    start_month = lit(first_month)
    end_month = lit(last_month)
    snapshots_df = open_tables(spark, source)["stock"].filter(
        period.between(
            timestamp_ntz_literal(first_month),
            add_months(end_month, 1).cast("timestamp_ntz"),
        )
        & (period == truncate_to_month(period).cast("timestamp_ntz"))
    )
    # Each window partition has at most one row per month.
    next_snapshot_day = lead(day).over(
        Window.partitionBy("branch_id", "item_key").orderBy(day)
    )
    balances_df = (
        holdings(snapshots_df.withColumn("day", period.cast("date")), "day")
        .withColumn("stays", next_snapshot_day == add_months(day, 1))
        .groupBy("day", "branch_id")
        .agg(
            count("*").alias("held"),
            count_if("stays").alias("stayed"),
            total("amount").alias("amount"),
        )
    )

    # Each snapshot is both the previous month's closing balance and its own month's opening one.
    is_opening = col("month_start") == day

    def sum_if(condition: Column, name: str) -> Column:
        return zeroifnull(F.sum(when(condition, col(name))))

    opening = sum_if(is_opening, "held")
    closing = sum_if(~is_opening, "held")
    retained = sum_if(is_opening, "stayed")
    return (
        balances_df.withColumn("month_start", explode(array(add_months(day, -1), day)))
        .filter(col("month_start").between(start_month, end_month))
        .groupBy("month_start", "branch_id")
        .agg(
            opening.alias("opening"),
            (closing - retained).alias("arrived"),
            (opening - retained).alias("departed"),
            closing.alias("closing"),
            sum_if(is_opening, "amount").alias("opening_amount"),
            sum_if(~is_opening, "amount").alias("closing_amount"),
        )
    )
