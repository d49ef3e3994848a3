"""Maintain the current stock balance per branch, status and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from depotwise.plans.items import get_current_stock
from depotwise.sinks.keyed import KeyedTable, keep_latest_by_key
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, create_scratch_folder
from depotwise.streaming.job import StreamJob, merge_idempotently
from depotwise.streaming.replay import replay

_BALANCE_KEY = ("branch_id", "status_id", "product_id")
_SCHEMA = (
    "branch_id string, status_id string, product_id string, "
    "qty decimal(38,3), amount decimal(38,2), row_count bigint, batch_id bigint"
)


class StockBalanceJob(StreamJob):
    """Sums stock register rows in a stateful aggregation and upserts the changed balances."""

    inputs = ("stock",)
    keeps_state = True

    def __init__(self, home: Folder) -> None:
        super().__init__(home)
        self._balances = KeyedTable(
            home / "balances",
            _SCHEMA,
            _BALANCE_KEY,
            keep_latest_by_key(_BALANCE_KEY, ["batch_id"]),
        )

    def changes(self, streams: Tables) -> DataFrame:
        sums = (F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
        return (
            get_current_stock(streams)
            .groupBy(*_BALANCE_KEY)
            .agg(*sums, count("*").alias("row_count"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Rebalance to avoid small files; otherwise every state partition would write its own.
        balances = batch.withColumn("batch_id", lit(batch_id)).hint(
            "rebalance", *_BALANCE_KEY
        )
        merge_idempotently(self._balances, balances, batch_id)

    def result(self) -> DataFrame:
        return self._balances.read().filter(col("qty") > 0).drop("batch_id")


def stream_stock_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the stock register and return the current balances with a positive quantity."""
    return replay(
        StockBalanceJob(create_scratch_folder(spark, "stock_balance")),
        open_tables(spark, source),
    )
