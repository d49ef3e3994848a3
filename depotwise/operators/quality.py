"""Data quality checks for a target table's key, type and length constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    length,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from depotwise.functions.identifiers import is_guid
from depotwise.operators.joins import count_duplicates, lookup_join

VIOLATIONS_COL = "violations"


@dataclass(frozen=True)
class QualityCheck:
    """A rule for one column, and the condition under which a row violates it."""

    column: str
    rule: str
    broken: Column


@dataclass(frozen=True)
class TableRules:
    """Constraints on a target table. Nulls are allowed in all columns except the primary key."""

    primary_key: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    guids: tuple[str, ...] = ()

    def value_checks(self) -> list[QualityCheck]:
        """Return the row-level checks: maximum lengths and GUID format."""
        return [
            *(
                QualityCheck(c, "too_long", length(c) > limit)
                for c, limit in self.max_lengths.items()
            ),
            *(QualityCheck(c, "bad_guid", ~is_guid(col(c))) for c in self.guids),
        ]


def build_conversion_check(
    column: str, rule: str, source: Column, converted: Column
) -> QualityCheck:
    """Build a check that fails when a lenient conversion turns a non-null value into null."""
    return QualityCheck(column, rule, source.isNotNull() & converted.isNull())


def build_violations_array(checks: Iterable[QualityCheck]) -> Column:
    """Build an array of (``column_name``, ``rule``, ``bad_value``) for a row's failed checks."""
    violations = (
        when(c.broken, struct(lit(c.column), lit(c.rule), col(c.column).cast("string")))
        for c in checks
    )
    array_type = "array<struct<column_name: string, rule: string, bad_value: string>>"
    return array_compact(array(*violations).cast(array_type))


def with_violations(
    df: DataFrame, constraints: TableRules, extra_checks: Iterable[QualityCheck] = ()
) -> DataFrame:
    """Add a ``violations`` column listing each row's failed constraints and extra checks."""
    columns = df.columns
    checks = [*constraints.value_checks(), *extra_checks]
    if key := constraints.primary_key:
        duplicate_keys_df = count_duplicates(df.select(key), "_copies").filter(
            col("_copies") > 1
        )
        df = lookup_join(df, duplicate_keys_df, key, "left")
        checks.append(QualityCheck(key, "null_key", col(key).isNull()))
        checks.append(QualityCheck(key, "duplicate_key", col("_copies").isNotNull()))
    return df.select(*columns, build_violations_array(checks).alias(VIOLATIONS_COL))


def cast_and_validate(
    df: DataFrame, schema: StructType, constraints: TableRules
) -> DataFrame:
    """Cast to ``schema`` by name and add ``violations``, reporting failed casts as ``bad_type``."""
    casts = {
        column.name: col(column.name).try_cast(column.dataType) for column in schema
    }
    cast_checks = [
        build_conversion_check(name, "bad_type", col(name), cast)
        for name, cast in casts.items()
    ]
    checked_df = with_violations(df, constraints, cast_checks)
    return checked_df.select(
        *(cast.alias(name) for name, cast in casts.items()), VIOLATIONS_COL
    )


def get_invalid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows with at least one violation."""
    return checked_df.filter(size(VIOLATIONS_COL) > 0)


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows with no violations, dropping the ``violations`` column."""
    return checked_df.filter(size(VIOLATIONS_COL) == 0).drop(VIOLATIONS_COL)


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null and duplicate values of ``key``, with ``row_count`` and ``distinct_rows``."""
    return (
        count_duplicates(df, "_copies")
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .filter(col(key).isNull() | (col("row_count") > 1))
    )
