"""Audits of the source tables: primary keys, foreign keys and free-text columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_if,
    length,
    lit,
    when,
    zeroifnull,
)

from depotwise.functions.identifiers import PADDING_CHARS
from depotwise.operators.joins import count_duplicates, union_all
from depotwise.operators.quality import find_key_violations
from depotwise.sources.tables import Source, Tables, open_tables

# The expected primary key column of each replicated table.
PRIMARY_KEYS = {
    "territory": "id4",
    "product": "product_id",
    "warehouse": "warehouse_id",
    "receipt_doc": "doc_id",
    "defect_doc": "doc_id",
}

# Join keys used by the dimension and fact tables, mapping child column to parent column.
FOREIGN_KEYS = {
    "stock.product_id": "product.product_id",
    "stock.warehouse_id": "warehouse.warehouse_id",
    "receipt_line.doc_id": "receipt_doc.doc_id",
    "defect_line.doc_id": "defect_doc.doc_id",
    "branch.city_id": "city.id",
    "branch.territory_id": "territory.id4",
    "city.region_id": "geo_region.id",
}

FREE_TEXT_COLUMNS = (
    "branch.name",
    "product.name",
    "product.code",
    "warehouse.name",
    "defect_doc.number",
    "defect_line.sn",
)


def check_primary_key(
    spark: SparkSession, source: Source, keys: Mapping[str, str] = PRIMARY_KEYS
) -> DataFrame:
    """Find the null and duplicate keys that would violate each table's primary key."""
    tables = open_tables(spark, source)
    return union_all(
        find_key_violations(tables[table], key).select(
            lit(table).alias("table_name"),
            col(key).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
        )
        for table, key in keys.items()
    )


def orphan_reference_audit(
    spark: SparkSession, source: Source, foreign_keys: Mapping[str, str] = FOREIGN_KEYS
) -> DataFrame:
    """Count the child rows with a null or orphaned value for each foreign key."""
    tables = open_tables(spark, source)
    value = col("value")
    is_orphan = value.isNotNull() & col("parents").isNull()

    def audit_foreign_key(child_col: str, parent_col: str) -> DataFrame:
        parent_counts = _value_counts(tables, parent_col).withColumnRenamed(
            "rows", "parents"
        )
        return (
            _value_counts(tables, child_col)
            .join(parent_counts, "value", "left")
            .agg(
                lit(child_col).alias("child_column"),
                _count_rows_where(lit(True)).alias("child_rows"),
                _count_rows_where(value.isNull()).alias("null_rows"),
                _count_rows_where(is_orphan).alias("orphan_rows"),
                count_if(is_orphan).alias("orphan_values"),
            )
        )

    return union_all(
        audit_foreign_key(child_col, parent_col)
        for child_col, parent_col in foreign_keys.items()
    )


def source_column_profile(
    spark: SparkSession, source: Source, columns: Iterable[str] = FREE_TEXT_COLUMNS
) -> DataFrame:
    """Profile text columns for length and for values that staging or type inference could corrupt."""
    tables = open_tables(spark, source)
    value = col("value")
    metrics = [
        _count_rows_where(lit(True)).alias("row_count"),
        _count_rows_where(value.isNull()).alias("null_values"),
        _count_rows_where(value == "").alias("empty_values"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        _count_rows_where(btrim(value, lit(PADDING_CHARS)) != value).alias("padded"),
        _count_rows_where(value.rlike(r'[;"\r\n]')).alias("need_quotes"),
        _count_rows_where(value.rlike(r"^0\d+\z")).alias("leading_zero"),
    ]
    return union_all(
        _value_counts(tables, column).agg(lit(column).alias("source_column"), *metrics)
        for column in columns
    )


def _value_counts(tables: Tables, qualified_column: str) -> DataFrame:
    table, column = qualified_column.split(".")
    return count_duplicates(tables[table].select(col(column).alias("value")), "rows")


def _count_rows_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("rows"))))
