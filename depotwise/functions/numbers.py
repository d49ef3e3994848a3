"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

# Result types for aggregated amounts and quantities.
MONEY_TYPE = "decimal(38,2)"
QUANTITY_TYPE = "decimal(38,3)"


def total(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(value) < float("inf")
