"""Tests for source tables, SQL files and source name mapping."""

from __future__ import annotations

import pytest

from depotwise.plans.items import get_current_stock
from depotwise.sources.name_mapping import (
    DEFECT_LINES,
    MissingColumnsError,
    read_keyed_defect_lines,
)
from depotwise.sources.sql_file import run_sql_file
from depotwise.sources.tables import open_tables
from tests.builders import table
from tests.compare import to_multiset

LINES = [("d", "k", " sn ", "lot"), ("d", "k", " sn ", "lot"), ("d", None, "sn", None)]
SOURCE_NAMES = [column.source_name for column in DEFECT_LINES.columns]


def test_partitioned_stock_table_is_pruned_and_preserves_column_order(
    spark, awkward, tmp_path
):
    unpartitioned_tables = open_tables(spark, awkward)
    unpartitioned_tables["stock"].write.partitionBy("period").parquet(
        str(tmp_path / "stock.parquet")
    )
    # Corrupt the historical partitions so the read fails unless they are pruned.
    for file in tmp_path.glob("stock.parquet/period=202*/*.parquet"):
        file.write_text("not Parquet")
    assert to_multiset(get_current_stock(open_tables(spark, tmp_path))) == to_multiset(
        get_current_stock(unpartitioned_tables)
    )


def test_catalog_tables_are_conformed_to_declared_schema(spark):
    spark.sql("SELECT 'x' AS extra, 'Регион' AS name, 1 AS id").createGlobalTempView(
        "geo_region"
    )
    regions_df = open_tables(spark, "catalog:global_temp")["geo_region"]
    spark.catalog.dropGlobalTempView("geo_region")
    assert regions_df.dtypes == [("id", "bigint"), ("name", "string")]
    assert to_multiset(regions_df) == to_multiset([(1, "Регион")])


def test_run_sql_file_reads_file_at_runtime_and_binds_parameters(spark, tmp_path):
    tables = {"warehouse": table(spark, "warehouse", [("w1", "it's"), ("w2", "Склад")])}
    sql_path = tmp_path / "dataset.sql"
    sql_path.write_text(
        "-- по имени\nSELECT warehouse_id FROM {warehouse} WHERE name = :name", "utf-8"
    )
    assert to_multiset(
        run_sql_file(spark, sql_path, tables, {"name": "it's"})
    ) == to_multiset([("w1",)])

    sql_path.write_text(
        "SELECT warehouse_id FROM {warehouse} WHERE name RLIKE '^С.{4}$'", "utf-8-sig"
    )
    assert to_multiset(run_sql_file(spark, sql_path, tables)) == to_multiset([("w2",)])
    assert not spark.catalog.tableExists("warehouse")


def test_dotted_cyrillic_column_names_are_mapped_in_any_order(spark, folder):
    source_df = table(spark, "defect_line", [line[::-1] for line in LINES]).toDF(
        *SOURCE_NAMES[::-1]
    )
    source_df.write.parquet((folder / "Документ.Брак.Строки").uri)
    lines_df = read_keyed_defect_lines(folder)
    assert lines_df.columns == ["doc_id", "item_key", "sn", "lot_id"]
    assert to_multiset(lines_df) == to_multiset(LINES[:2])


def test_missing_source_column_is_named_in_error(spark, folder):
    source_df = table(spark, "defect_line", LINES).toDF(*SOURCE_NAMES[:3], "Партия")
    source_df.write.parquet((folder / DEFECT_LINES.source_name).uri)
    with pytest.raises(MissingColumnsError, match="no column Партия.Ссылка"):
        read_keyed_defect_lines(folder)
