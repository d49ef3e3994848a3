"""Run Spark SQL queries against the source tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from depotwise.sources.tables import Source, open_tables


def run_sql(
    spark: SparkSession,
    query: str,
    source: Source,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query that references tables as ``{stock}`` and parameters as ``:status``.

    Parameters are bound by Spark, never interpolated into the SQL. No temporary views are left in
    the session. Braces around anything other than a table name are treated as literal text.
    """
    tables = open_tables(spark, source)
    referenced_tables = {
        name: tables[name] for name in tables if f"{{{name}}}" in query
    }
    if referenced_tables:
        placeholder_pattern = "|".join(
            re.escape(f"{{{name}}}") for name in referenced_tables
        )
        query = re.sub(rf"({placeholder_pattern})|([{{}}])", r"\1\2\2", query)
    return spark.sql(query, args=dict(parameters or {}), **referenced_tables)


def run_sql_file(
    spark: SparkSession,
    file: str | Traversable,
    source: Source,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run the query in a UTF-8 file with :func:`run_sql`. The file is re-read on every call."""
    query = (Path(file) if isinstance(file, str) else file).read_text(
        encoding="utf-8-sig"
    )
    return run_sql(spark, query, source, parameters)
