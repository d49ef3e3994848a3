"""Helpers that build small source tables from dictionaries; omitted columns are null."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotwise.sources.tables import SCHEMAS

at = datetime.fromisoformat


def write_tables(folder: Path, rows_by_table: Mapping[str, list[dict]]) -> Path:
    """Write all source tables as Parquet; those not in ``rows_by_table`` are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return folder


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return make_df(spark, SCHEMAS[name], rows)


def make_csv_files_df(spark: SparkSession, *bodies: str | None) -> DataFrame:
    """Create a DataFrame of landed files with IDs starting at 1 and timestamps one day apart."""
    rows = [
        (object_id, datetime(2023, 1, object_id), body)
        for object_id, body in enumerate(bodies, 1)
    ]
    return make_df(
        spark, "object_id bigint, landed_at timestamp_ntz, body string", rows
    )


def make_response_body(*records: tuple) -> str:
    """Serialize (product, serial, supplier) records as a supplier service JSON response."""
    fields = ("NomenclatureID", "SN", "SupplierID")
    return json.dumps([dict(zip(fields, record, strict=True)) for record in records])


def with_failing_task(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra partition whose task raises an error."""
    first_field = df.schema[0]
    error_col = (
        raise_error("made to fail").cast(first_field.dataType).alias(first_field.name)
    )
    failing_df = df.sparkSession.range(1, numPartitions=1).select(error_col)
    return df.unionByName(failing_df, allowMissingColumns=True)


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
