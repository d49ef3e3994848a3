"""The source tables and their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "territory": (
        "id2 bigint, name2 string, code2 string, id3 bigint, name3 string, code3 string, "
        "id4 bigint, name4 string, code4 string"
    ),
    "geo_region": "id bigint, name string",
    "city": "id bigint, name string, region_id bigint, source_id binary",
    "branch": (
        "id bigint, name string, code decimal(18,0), source_id binary, territory_id bigint, "
        "city_id bigint, date_open_id int, date_close_id int, type string, format string, "
        "total_area double, sales_area double, rental_rate double"
    ),
    "stock": (
        "period timestamp_ntz, branch_id string, status_id string, product_id string, "
        "item_key string, warehouse_id string, amount decimal(18,2), qty decimal(18,3)"
    ),
    "product": "product_id string, name string, code string",
    "warehouse": "warehouse_id string, name string",
    "receipt_doc": "doc_id string, op string, ts timestamp_ntz, loaded_at timestamp_ntz",
    "receipt_line": "doc_id string, item_key string",
    "defect_doc": (
        "doc_id string, number string, op string, ts timestamp_ntz, posted int, "
        "loaded_at timestamp_ntz"
    ),
    "defect_line": "doc_id string, item_key string, sn string, lot_id string",
    "landed_object": (
        "object_id bigint, feed string, landed_at timestamp_ntz, status int, request string, "
        "body string"
    ),
}

Tables = Mapping[str, DataFrame]

# A folder containing ``<table>.parquet`` for each table, ``catalog:<database>`` for a database in
# the Spark catalog, or a mapping of table names to DataFrames.
Source = str | os.PathLike | Tables

_CATALOG_PREFIX = "catalog:"


class LazyTables(Tables):
    """A mapping of the tables at a location, each read on access with its declared schema."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        schema = get_table_schema(name)
        if self._location.startswith(_CATALOG_PREFIX):
            df = self._spark.table(
                f"{self._location.removeprefix(_CATALOG_PREFIX)}.{name}"
            )
        else:
            df = self._spark.read.schema(schema).parquet(
                f"{self._location}/{name}.parquet"
            )
        # Restore the declared column order, since Spark puts partition columns last.
        return df.to(schema)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def get_table_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return (
        source if isinstance(source, Mapping) else LazyTables(spark, os.fspath(source))
    )
