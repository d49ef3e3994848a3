"""Funnel, transition and backlog reports for the defect-handling workflow."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    greatest,
    lit,
    median,
    stack,
    struct,
    try_divide,
)

from depotwise.functions.dates import (
    calendar_days_between,
    truncate_to_month,
    seconds_between,
)
from depotwise.operators.running import max_before, with_running_aggregates
from depotwise.plans.items import (
    get_earliest_event_times,
    get_posted_lines,
    get_receipt_lines,
    with_next_event,
)
from depotwise.settings import FIRST_DAY, LAST_DAY, OPERATIONS, Operations
from depotwise.sources.tables import Source, open_tables


def workflow_funnel(
    spark: SparkSession, source: Source, operations: Operations = OPERATIONS
) -> DataFrame:
    """Return received, assessed and approved counts and median wait days per intake month."""
    tables = open_tables(spark, source)
    items_df = get_earliest_event_times(
        get_receipt_lines(tables, operations), "received"
    )
    for step, op, previous_step in (
        ("assessed", operations.assess, "received"),
        ("approved", operations.approve, "assessed"),
    ):
        items_df = with_next_event(
            items_df, get_posted_lines(tables, op), step, previous_step, strictly=True
        )

    received = col("received")
    assessed = col("assessed")
    approved = col("approved")
    # The exact median keeps one counter per distinct value; whole days have low cardinality.
    return items_df.groupBy(truncate_to_month(received).alias("month_start")).agg(
        count(received).alias("received_items"),
        count(assessed).alias("assessed_items"),
        count(approved).alias("approved_items"),
        median(calendar_days_between(received, assessed)).alias("days_to_assess"),
        median(calendar_days_between(assessed, approved)).alias("days_to_approve"),
    )


def workflow_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frequency and mean hours of transitions between items' consecutive operations."""
    events_df = (
        get_posted_lines(open_tables(spark, source))
        .filter(col("op").isNotNull())
        .select("item_key", "ts", "doc_id", "op")
        .distinct()
    )
    previous_event = max_before(struct("ts", "doc_id", "op"))
    item_transitions_df = (
        with_running_aggregates(
            events_df, ["item_key"], ["ts", "doc_id"], previous=previous_event
        )
        .filter(col("previous").isNotNull())
        .groupBy(
            col("previous.op").alias("from_op"), col("op").alias("to_op"), "item_key"
        )
        .agg(
            count("*").alias("steps"),
            F.sum(seconds_between(col("previous.ts"), col("ts"))).alias("seconds"),
        )
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_op"))
    return (
        item_transitions_df.groupBy("from_op", "to_op")
        .agg(
            F.sum("steps").alias("transitions"),
            count("*").alias("item_count"),
            (F.sum("seconds").cast("double") / F.sum("steps") / 3600).alias(
                "mean_hours"
            ),
        )
        .withColumn("share", col("transitions") / total_outgoing)
    )


def daily_approval_backlog(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    operations: Operations = OPERATIONS,
) -> DataFrame:
    """Return the daily count of assessed items awaiting approval and their mean wait.

    An item is in the backlog from its first assessment until it is approved or closed. Each item
    emits a delta only on entry and departure; running totals over the calendar fill in the rest.
    """
    tables = open_tables(spark, source)
    items_df = with_next_event(
        get_earliest_event_times(
            get_posted_lines(tables, operations.assess), "entered"
        ),
        get_posted_lines(tables, operations.approve, operations.close),
        "departed",
        after="entered",
    )
    entry_day, departure_day = (
        calendar_days_between(lit(first_day), col(c)) for c in ("entered", "departed")
    )
    deltas_df = items_df.select(
        entry_day.alias("entry"),
        stack(lit(2), entry_day, lit(1), departure_day, lit(-1)).alias(
            "day_no", "change"
        ),
    )

    # All deltas before the first day are aggregated into day -1.
    num_days = (last_day - first_day).days + 1
    day_no, change = col("day_no"), col("change")
    daily_df = (
        deltas_df.filter(day_no < num_days)
        .unionByName(spark.range(num_days).toDF("day_no"), allowMissingColumns=True)
        .groupBy(greatest(day_no, lit(-1)).cast("int").alias("day_no"))
        .agg(
            count_if(change > 0).alias("entered"),
            count_if(change < 0).alias("departed"),
            F.sum(change * col("entry")).alias("entry_sum"),
        )
    )
    # An unpartitioned window is safe here: it has one row per report day, regardless of item count.
    running_window = Window.orderBy("day_no")
    backlog_size = F.sum(col("entered") - col("departed")).over(running_window)
    total_wait_days = backlog_size * day_no - F.sum("entry_sum").over(running_window)
    return daily_df.select(
        date_add(lit(first_day), day_no).alias("day"),
        "entered",
        "departed",
        backlog_size.alias("waiting"),
        try_divide(total_wait_days, backlog_size).alias("mean_wait_days"),
    ).filter(col("day") >= lit(first_day))
