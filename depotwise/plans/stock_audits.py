"""Audits of current stock: reconciliation against documents and unit cost outlier detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, when, zeroifnull

from depotwise.functions.numbers import MONEY_TYPE, QUANTITY_TYPE, total
from depotwise.operators.joins import count_duplicates, lookup_join
from depotwise.operators.running import sum_before, with_running_aggregates
from depotwise.plans.items import get_current_stock, join_headers
from depotwise.sources.tables import Source, open_tables
from depotwise.storage import materialize

# Receipt operations that move an item in or out. Later entries take precedence on timestamp ties.
MOVEMENT_OPERATIONS = ("intake", "return", "writeoff")


def stock_document_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find items whose register balance is inconsistent with their latest movement.

    The ``finding`` is ``negative`` for a negative balance, ``undocumented`` for a positive balance
    with no movement, ``not_released`` for a positive balance after a return or write-off, and
    ``missing`` for a zero or absent balance after an intake.
    """
    tables = open_tables(spark, source)
    headers = tables["receipt_doc"].filter(
        col("op").isin(*MOVEMENT_OPERATIONS) & col("ts").isNotNull()
    )
    movements = join_headers(
        tables["receipt_line"], headers.select("doc_id", "op", "ts")
    )
    balances = (
        get_current_stock(tables)
        .select("item_key", "qty", "amount")
        .dropna(subset="item_key")
    )

    # Union register rows and movements into a single sum/max aggregation to avoid a join.
    qty = col("qty")
    last_op = col("last_op")
    last_ts = greatest(*MOVEMENT_OPERATIONS)
    last_op_candidates = (
        when(col(op) == last_ts, op) for op in reversed(MOVEMENT_OPERATIONS)
    )
    finding = (
        when(qty < 0, "negative")
        .when((qty > 0) & last_op.isNull(), "undocumented")
        .when((qty > 0) & (last_op != "intake"), "not_released")
        .when((qty == 0) & (last_op == "intake"), "missing")
    )
    return (
        balances.unionByName(movements.drop("doc_id"), allowMissingColumns=True)
        .groupBy("item_key")
        .agg(
            zeroifnull(F.sum("qty")).cast(QUANTITY_TYPE).alias("qty"),
            total("amount").alias("amount"),
            *(
                F.max(when(col("op") == op, col("ts"))).alias(op)
                for op in MOVEMENT_OPERATIONS
            ),
        )
        .withColumn("last_op", coalesce(*last_op_candidates))
        .select(
            "item_key",
            finding.alias("finding"),
            qty,
            "amount",
            last_op,
            last_ts.alias("last_ts"),
        )
        .filter(col("finding").isNotNull())
    )


def unit_cost_outliers(
    spark: SparkSession, source: Source, factor: int = 10, min_peers: int = 3
) -> DataFrame:
    """Compare each position's unit cost with its product's lower median (``usual_cost``).

    A position is a branch's positive quantity and amount of one product and item. It is flagged as
    an ``outlier`` if either cost exceeds ``factor`` times the other and the product has at least
    ``min_peers`` positions.
    """
    positions = materialize(
        get_current_stock(open_tables(spark, source))
        .dropna(subset=["product_id", "item_key", "amount", "qty"])
        .groupBy("branch_id", "product_id", "item_key")
        .agg(F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
        .filter((col("qty") > 0) & (col("amount") > 0))
        .withColumn("unit_cost", _divide_and_round_to_cents(col("amount"), col("qty"))),
        "positions",
    )
    # Derive the median from a running count to avoid collecting a product's costs in one task.
    cost_counts = count_duplicates(
        positions.select("product_id", "unit_cost"), "positions"
    )
    ranked_costs = with_running_aggregates(
        cost_counts, ["product_id"], ["unit_cost"], cheaper=sum_before(col("positions"))
    )
    median_costs = (
        lookup_join(
            ranked_costs,
            count_duplicates(positions.select("product_id"), "peers"),
            "product_id",
        )
        .filter(2 * col("cheaper") < col("peers"))
        .groupBy("product_id", "peers")
        .agg(F.max("unit_cost").alias("usual_cost"))
    )
    unit_cost = col("unit_cost")
    median_cost = col("usual_cost")
    exceeds_threshold = (unit_cost > factor * median_cost) | (
        factor * unit_cost < median_cost
    )
    return lookup_join(positions, median_costs, "product_id").select(
        "branch_id",
        "product_id",
        "item_key",
        col("qty").cast(QUANTITY_TYPE),
        col("amount").cast(MONEY_TYPE),
        unit_cost,
        median_cost,
        "peers",
        (exceeds_threshold & (col("peers") >= min_peers)).alias("outlier"),
    )


def _divide_and_round_to_cents(amount: Column, qty: Column) -> Column:
    """Divide positive decimals and round half up, avoiding the double rounding of plain division."""
    dividend, divisor = 200 * amount + qty, 2 * qty
    return ((dividend - dividend % divisor) / divisor / 100).cast(MONEY_TYPE)
