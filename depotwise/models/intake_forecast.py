"""Forecast the daily number of items on receipt documents."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    datediff,
    dayofweek,
    explode,
    greatest,
    lit,
    map_from_entries,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from depotwise.functions.dates import in_time_range
from depotwise.plans.items import join_headers
from depotwise.settings import FIRST_DAY
from depotwise.sources.tables import Source, Tables, open_tables


def daily_volumes(tables: Tables, first_day: date, end_day: date) -> DataFrame:
    """Count distinct items (``actual``) per ``op`` and ``day``, filling missing days with zero.

    ``end_day`` is exclusive.
    """
    headers_df = tables["receipt_doc"].filter(
        col("op").isNotNull() & in_time_range(col("ts"), first_day, end_day)
    )
    doc_dates_df = headers_df.select(
        "doc_id", "op", col("ts").cast("date").alias("day")
    )
    volumes_df = (
        join_headers(tables["receipt_line"], doc_dates_df)
        .groupBy("op", "day")
        .agg(count_distinct("item_key").alias("items"))
    )
    # Each operation's map is bounded: at most one entry per day in the date range.
    items_by_day = map_from_entries(collect_list(struct("day", "items")))
    day = date_add(lit(first_day), col("day_no"))
    return (
        volumes_df.groupBy("op")
        .agg(items_by_day.alias("by_day"))
        .withColumn(
            "day_no", explode(sequence(lit(0), lit((end_day - first_day).days - 1)))
        )
        .select("op", day.alias("day"), zeroifnull(col("by_day")[day]).alias("actual"))
    )


def intake_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_DAY,
    forecast_from: date = date(2023, 2, 1),
    days: int = 28,
    trend_weeks: int = 52,
) -> DataFrame:
    """Return actual and forecast volume per operation for ``days`` days from ``forecast_from``.

    The forecast is a linear trend times a day-of-week seasonal index, both fitted on earlier days.
    The trend uses the last ``trend_weeks`` weeks, by default a full year to avoid seasonal bias.
    """
    volumes_df = daily_volumes(
        open_tables(spark, source), first_day, forecast_from + timedelta(days)
    )
    day_offset = datediff("day", lit(forecast_from))
    history = when(day_offset < 0, col("actual"))
    recent_history = when(day_offset >= -7 * trend_weeks, history)

    op_window = Window.partitionBy("op")
    weekday_window = Window.partitionBy("op", dayofweek("day"))
    mean = avg(history).over(op_window)
    intercept, slope = (
        fn(recent_history, day_offset).over(op_window)
        for fn in (regr_intercept, regr_slope)
    )
    trend = intercept + slope * day_offset
    forecast = coalesce(
        trend * try_divide(avg(history).over(weekday_window), mean), mean
    )
    return (
        volumes_df.withColumns({"forecast": greatest(forecast, lit(0.0)), "mean": mean})
        .filter((day_offset >= 0) & (col("mean") > 0))
        .drop("mean")
    )
