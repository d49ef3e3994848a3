"""Tests for full-table replication through staged CSV files."""

from __future__ import annotations

import gzip
import hashlib
import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from depotwise import storage
from depotwise.jobs.replication import replicate, source_replication
from depotwise.sinks.csv_stage import CsvStage
from depotwise.sinks.table import StoredTable
from depotwise.sources.tables import SCHEMAS, open_tables


def test_replicas_match_all_source_tables(spark, folder, tmp_path, awkward):
    sources = open_tables(spark, awkward)
    for name, replica in replicate(sources, folder / "tables", folder / "work").items():
        assert sorted(map(repr, replica.read().collect())) == sorted(
            map(repr, sources[name].collect())
        )
    assert not list(tmp_path.rglob("*.csv"))


def test_failed_load_preserves_existing_rows_and_staged_files(
    spark, folder, tmp_path, monkeypatch
):
    (replica,) = replicate(
        {"ids": spark.range(3)}, folder / "tables", folder / "work"
    ).values()
    monkeypatch.setattr(StoredTable, "replace", None)
    with pytest.raises(TypeError):
        replicate({"ids": spark.range(5)}, folder / "tables", folder / "work")
    assert replica.read().count() == 3
    assert list(tmp_path.rglob("*.csv"))


def test_sources_are_staged_as_gzipped_csv_and_cleaned_up_after_load(
    spark, awkward, folder, monkeypatch
):
    staged_files, original_clear = {}, CsvStage.clear

    def read_and_clear(stage: CsvStage) -> None:
        files = Path(stage.current().folder.uri).glob("part-*")
        staged_files.update({file: file.read_bytes() for file in files})
        original_clear(stage)

    monkeypatch.setattr(CsvStage, "clear", read_and_clear)
    monkeypatch.setattr(storage, "shared_folder", lambda _: folder)
    source_replication(spark, awkward)
    decompressed = {
        file: gzip.decompress(content) for file, content in staged_files.items()
    }
    headers = {
        file.parts[-3]: text.decode().partition("\n")[0]
        for file, text in decompressed.items()
    }
    assert headers.keys() == {*SCHEMAS, "serials"}
    assert headers["product"] == "product_id;name;code"
    assert (
        sum(map(len, staged_files.values())) < sum(map(len, decompressed.values())) / 2
    )
    assert not any(file.exists() for file in staged_files)


def test_control_totals_match_sources_regardless_of_session_time_zone(
    spark, awkward, configure
):
    def checksum(value) -> int:
        if isinstance(value, datetime):
            value = (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        data = value if isinstance(value, bytes) else str(value).encode()
        return int(hashlib.md5(data).hexdigest()[:8], 16)

    tables = {name: pq.read_table(awkward / f"{name}.parquet") for name in SCHEMAS}
    expected = {}
    for name, arrow_table in (
        tables | {"serials": tables["defect_line"].select(["sn"])}
    ).items():
        for column in arrow_table.schema:
            values = arrow_table[column.name].drop_null().to_pylist()
            if column.type == "double":
                totals = None, pytest.approx(
                    sum(abs(v) for v in values if math.isfinite(v))
                )
            else:
                totals = sum(map(checksum, values)), None
            expected[name, column.name] = (
                len(arrow_table),
                len(arrow_table) - len(values),
                *totals,
            )

    configure({"spark.sql.session.timeZone": "America/New_York"})
    assert {
        row[:2]: row[2:] for row in source_replication(spark, awkward).collect()
    } == expected
