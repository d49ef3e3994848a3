"""Jobs that refresh the current and historical stock ageing tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from depotwise.periods import Period, to_filter_condition
from depotwise.plans.ageing import get_holdings_with_age, build_historical_age_profile
from depotwise.settings import REPORT_DATE
from depotwise.sinks.publish import full_refresh
from depotwise.sinks.table import StoredTable
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, create_scratch_folder


def refresh_current_ageing(
    tables: Tables, location: Folder, as_of_date: date
) -> StoredTable:
    """Overwrite the current ageing table, leaving it unchanged if there are no holdings."""
    holdings_df = get_holdings_with_age(tables, as_of_date)
    table = StoredTable(location, holdings_df.schema)
    full_refresh(table, holdings_df)
    return table


def rebuild_age_history(
    tables: Tables, location: Folder, period: datetime | None = None
) -> StoredTable:
    """Rebuild the age profile for all past periods, or only for ``period`` if given.

    Rebuilding a single period leaves the other monthly partitions untouched.
    """
    period_range = period and Period("period", period, period + datetime.resolution)
    profile_df = build_historical_age_profile(
        tables, period_range and to_filter_condition(period_range)
    )
    table = StoredTable(location, profile_df.schema, monthly_by="period")
    if period_range is None:
        table.replace(profile_df)
    else:
        table.replace_where(period_range, profile_df)
    return table


def stock_ageing_all_branches(
    spark: SparkSession, source: Source, as_of_date: date = REPORT_DATE
) -> DataFrame:
    """Return on-hand stock for all branches and statuses: one row per holding, with its balance."""
    location = create_scratch_folder(spark, "current_ageing")
    return refresh_current_ageing(
        open_tables(spark, source), location, as_of_date
    ).read()


def ageing_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the stock age profile for past periods, which the hourly snapshot does not keep."""
    location = create_scratch_folder(spark, "age_history")
    return rebuild_age_history(open_tables(spark, source), location).read()
