"""Late-arriving documents: their load delays and the closed periods they make stale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    percentile,
    when,
)

from depotwise.functions.dates import calendar_days_between, truncate_to_month
from depotwise.operators.joins import semi_join, union_all
from depotwise.operators.running import max_before, with_running_aggregates
from depotwise.plans.items import (
    days_in_status,
    holdings,
    is_posted_with_timestamp,
    timestamp_for_operation,
    nullify_steps_before_receipt,
    join_headers,
)
from depotwise.settings import OPERATIONS, Operations
from depotwise.sources.tables import Source, open_tables
from depotwise.storage import materialize


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the calendar days from event time to load time, per header table and operation.

    This is the lookback window a period overwrite needs to pick up late documents. Documents dated
    after their load time count as on time, and those missing either timestamp are excluded.
    """
    tables = open_tables(spark, source)
    delay = greatest(calendar_days_between(col("ts"), col("loaded_at")), lit(0)).alias(
        "delay"
    )
    header_delays = (
        tables[table_name]
        .dropna(subset=["ts", "loaded_at"])
        .select(lit(table_name).alias("table_name"), "doc_id", "op", delay)
        for table_name in ("receipt_doc", "defect_doc")
    )
    # The exact percentile keeps a counter per distinct value; whole-day delays have low cardinality.
    return (
        union_all(header_delays)
        .distinct()
        .groupBy("table_name", "op")
        .agg(
            count("*").alias("documents"),
            count_if(col("delay") > 0).alias("late_documents"),
            percentile("delay", 0.99).alias("p99_days"),
            F.max("delay").alias("max_days"),
        )
    )


def periods_to_restate(
    spark: SparkSession, source: Source, operations: Operations = OPERATIONS
) -> DataFrame:
    """Find the monthly periods in which late-arriving documents changed a holding's age.

    Each holding's age at the start of the month is computed twice from the documents dated before
    then: once from all of them and once from those already loaded. Periods where the two differ
    must be rebuilt in the age history. A document without a load time counts as on time.
    """
    tables = open_tables(spark, source)
    ops_by_step = {
        "received": operations.intake,
        "assessed": operations.assess,
        "approved": operations.approve,
    }
    header_filters = {
        "receipt": (col("op") == operations.intake) & col("ts").isNotNull(),
        "defect": is_posted_with_timestamp() & col("op").isin(*operations.steps),
    }

    def get_events(doc_type: str) -> DataFrame:
        headers = tables[f"{doc_type}_doc"].filter(header_filters[doc_type])
        header_times = headers.select(
            "doc_id", "op", "ts", greatest("ts", "loaded_at").alias("arrived")
        )
        return join_headers(tables[f"{doc_type}_line"], header_times).select(
            "item_key", "op", "ts", "arrived"
        )

    events = materialize(
        union_all(map(get_events, header_filters)).distinct(), "events"
    )
    late_events = events.filter(
        truncate_to_month(col("arrived")) > truncate_to_month(col("ts"))
    )
    period = col("period")
    monthly_stock = tables["stock"].filter(
        period == truncate_to_month(period).cast("timestamp_ntz")
    )
    affected_holdings = holdings(
        semi_join(monthly_stock, late_events, "item_key"), "period"
    )

    # Each event appears at both its event time and its arrival time. Holdings sort first on ties.
    time_cols = ("ts", "arrived")
    events = semi_join(events, late_events, "item_key")
    exploded_times = explode(
        create_map(
            *(arg for time_col in time_cols for arg in (lit(time_col), time_col))
        )
    )
    timeline = affected_holdings.select(
        "item_key", period.alias("time"), "branch_id"
    ).unionByName(
        events.select("item_key", "op", "ts", exploded_times.alias("clock", "time")),
        allowMissingColumns=True,
    )
    latest_step_aggs = {
        f"{step}_by_{time_col}": max_before(
            when(col("clock") == time_col, timestamp_for_operation(op))
        )
        for time_col in time_cols
        for step, op in ops_by_step.items()
    }
    snapshots = with_running_aggregates(
        timeline, ["item_key"], ["time", "clock", "branch_id"], **latest_step_aggs
    )
    snapshots = snapshots.filter(col("clock").isNull())
    for time_col in time_cols:
        with_steps = snapshots.withColumns(
            {step: col(f"{step}_by_{time_col}") for step in ops_by_step}
        )
        age = days_in_status(col("time"))
        snapshots = nullify_steps_before_receipt(with_steps).withColumn(
            f"age_by_{time_col}", age
        )
    return (
        snapshots.filter(~col("age_by_ts").eqNullSafe(col("age_by_arrived")))
        .groupBy(col("time").alias("period"))
        .agg(
            count("*").alias("holdings"), count_distinct("branch_id").alias("branches")
        )
    )
