"""Incremental updates of the item status table."""

from __future__ import annotations

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from depotwise.functions.dates import timestamp_ntz_literal
from depotwise.operators.joins import semi_join, union_all
from depotwise.plans.items import (
    get_headers_for_lines,
    item_status,
    filter_tables_by_items,
)
from depotwise.sinks.keyed import KeyedTable, keep_latest_by_key
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, materialize, create_scratch_folder

_STEP_TIME_COLUMNS = ("received", "assessed", "approved")
_LINE_TABLE_BY_HEADER = {"receipt_doc": "receipt_line", "defect_doc": "defect_line"}
_SCHEMA = (
    "item_key string, received timestamp_ntz, assessed timestamp_ntz, approved timestamp_ntz, "
    "change string, revision int"
)


class ItemStatusTable:
    """Latest step timestamps per received item, with a watermark on the headers' ``loaded_at``.

    ``change`` records the last operation on a row: ``inserted`` or ``updated``, or ``unchanged``
    if it dates from the initial build. Lines are assumed to arrive together with their header.
    """

    def __init__(self, location: Folder) -> None:
        key_columns = ["item_key"]
        self._table = KeyedTable(
            location,
            _SCHEMA,
            key_columns,
            keep_latest_by_key(key_columns, ["revision"]),
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("revision")

    def build(self, tables: Tables, cutoff: datetime) -> None:
        """Build the table from headers whose ``loaded_at`` is null or before ``cutoff``."""
        in_initial_load = col("loaded_at").isNull() | (
            col("loaded_at") < timestamp_ntz_literal(cutoff)
        )
        filtered_tables = ChainMap(
            {
                name: tables[name].filter(in_initial_load)
                for name in _LINE_TABLE_BY_HEADER
            },
            tables,
        )
        status_df = item_status(filtered_tables).withColumns(
            {"change": lit("unchanged"), "revision": lit(0)}
        )
        self._table.reset(status_df, revision=0, read_until=cutoff.isoformat())

    def update(self, tables: Tables) -> None:
        """Recompute the items on headers loaded since the watermark and upsert the changed rows.

        The watermark is inclusive because more headers may have arrived with the same timestamp.
        Headers with a null ``loaded_at`` are always reprocessed, as their arrival time is unknown.
        """
        metadata = self._table.notes
        watermark = datetime.fromisoformat(metadata["read_until"])
        is_new = col("loaded_at").isNull() | (
            col("loaded_at") >= timestamp_ntz_literal(watermark)
        )
        receipts_df, defects_df = (
            tables[name].filter(is_new).select("doc_id", "loaded_at")
            for name in _LINE_TABLE_BY_HEADER
        )
        header_count, max_loaded_at = (
            receipts_df.unionByName(defects_df)
            .agg(count("*"), F.max("loaded_at"))
            .first()
        )
        if not header_count:
            return
        item_key_dfs = [
            semi_join(tables[line_table], headers_df, "doc_id").select("item_key")
            for line_table, headers_df in zip(
                _LINE_TABLE_BY_HEADER.values(), (receipts_df, defects_df), strict=True
            )
        ]
        affected_items_df = materialize(union_all(item_key_dfs).distinct(), "items")

        existing_df = self._table.read_for(affected_items_df)
        revision = metadata["revision"] + 1
        change_type = when(col("before").isNull(), "inserted").otherwise("updated")
        changes_df = (
            item_status(_filter_documents_by_items(tables, affected_items_df))
            .join(
                existing_df.select(
                    "item_key", struct(*_STEP_TIME_COLUMNS).alias("before")
                ),
                "item_key",
                "left",
            )
            .filter(~col("before").eqNullSafe(struct(*_STEP_TIME_COLUMNS)))
            .select(
                "item_key",
                *_STEP_TIME_COLUMNS,
                change_type.alias("change"),
                lit(revision).alias("revision"),
            )
        )
        self._table.merge(
            changes_df,
            revision=revision,
            read_until=(max_loaded_at or watermark).isoformat(),
        )


def item_status_incremental(
    spark: SparkSession,
    source: Source,
    initial_load_cutoff: datetime = datetime(2023, 2, 1),
) -> DataFrame:
    """Return the item statuses after an initial build and one incremental update."""
    tables = open_tables(spark, source)
    status_table = ItemStatusTable(create_scratch_folder(spark, "item_status"))
    status_table.build(tables, initial_load_cutoff)
    status_table.update(tables)
    return status_table.read()


def _filter_documents_by_items(tables: Tables, items_df: DataFrame) -> Tables:
    """Return all lines and headers for ``items_df``. A small item set needs only table scans."""
    document_tables = {}
    filtered_tables = filter_tables_by_items(tables, items_df)
    for header_table, line_table in _LINE_TABLE_BY_HEADER.items():
        document_tables[line_table] = materialize(
            filtered_tables[line_table], line_table
        )
        document_tables[header_table] = get_headers_for_lines(
            document_tables[line_table], tables[header_table]
        )
    return document_tables
