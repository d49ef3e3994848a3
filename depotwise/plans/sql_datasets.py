"""Datasets that analysts maintain as Spark SQL files in the ``datasets`` folder."""

from __future__ import annotations

from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from depotwise.settings import CURRENT_PERIOD
from depotwise.sources.sql_file import run_sql_file
from depotwise.sources.tables import Source


def stock_by_storehouse(
    spark: SparkSession,
    source: Source,
    period: datetime = CURRENT_PERIOD,
    status: str = "defective",
) -> DataFrame:
    """Aggregate items, amount and quantity by branch and storehouse for one period and status."""
    return _run_dataset_query(
        spark,
        "stock_by_storehouse.sql",
        source,
        period=period.isoformat(),
        status=status,
    )


def stock_share_by_status(
    spark: SparkSession, source: Source, period: datetime = CURRENT_PERIOD
) -> DataFrame:
    """Return each status's share of the value of each branch's stock on hand."""
    return _run_dataset_query(
        spark, "stock_share_by_status.sql", source, period=period.isoformat()
    )


def _run_dataset_query(
    spark: SparkSession, file_name: str, source: Source, **parameters: str
) -> DataFrame:
    return run_sql_file(
        spark, files(__package__) / "datasets" / file_name, source, parameters
    )
