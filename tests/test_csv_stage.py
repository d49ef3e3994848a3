"""Tests that CSV staging round-trips values losslessly. The edge-case strings are synthetic."""

from __future__ import annotations

import csv
import math
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from depotwise.jobs.transfer import export_query
from depotwise.sinks.csv_stage import CsvStage
from tests.builders import at, with_failing_task, make_df, table
from tests.compare import to_multiset

SIMPLE_SCHEMA = "n int, text string"


def test_strings_with_special_characters_round_trip(spark, folder):
    alphabet = '";\n\r\\N \t\0#\ufeffё'
    texts = [None, "NA", "null", "007", "x" * 100_000]
    texts += [
        "".join(chars) for size in range(4) for chars in product(alphabet, repeat=size)
    ]
    rows = [(text, text) for text in texts]
    extract = CsvStage(folder).write(make_df(spark, "first string, last string", rows))
    assert extract.rows == len(rows)
    assert to_multiset(extract.read()) == to_multiset(rows)


def test_typed_values_round_trip(spark, folder):
    schema = "n bigint, amount decimal(38,3), area double, day date, ts timestamp_ntz, flag boolean"
    max_precision_decimal = Decimal("9" * 35 + ".001")
    rows = [
        (
            -(2**63),
            max_precision_decimal,
            0.1 + 0.2,
            date(2999, 12, 31),
            at("3999-11-01"),
            True,
        ),
        (
            0,
            Decimal("0.000"),
            -math.inf,
            date(1000, 1, 1),
            at("2021-03-14 02:30:00.000001"),
            False,
        ),
        (None,) * 6,
    ]
    CsvStage(folder).write(make_df(spark, schema, rows))
    assert to_multiset(CsvStage(folder).current().read()) == to_multiset(rows)


@pytest.mark.parametrize(
    ("schema", "values"),
    [
        ("`a.b` string", [None, "", None, " ", "\n", ";"]),
        ("n int", [None, 0]),
        ("id binary", [None, b"", b"\0", bytes(range(256))]),
    ],
)
def test_single_column_and_binary_data_round_trip(spark, folder, schema, values):
    df = make_df(spark, schema, [(value,) for value in values])
    staged_df = CsvStage(folder).write(df).read()
    assert (staged_df.dtypes, to_multiset(staged_df)) == (df.dtypes, to_multiset(df))


def test_unsupported_type_raises_error_naming_the_column(spark, folder):
    with pytest.raises(ValueError, match="tags:array<int>"):
        CsvStage(folder).write(make_df(spark, "n int, tags array<int>", []))


def test_writes_standard_semicolon_delimited_csv(spark, folder):
    df = make_df(spark, SIMPLE_SCHEMA, [(1, 'a;"б"\r\n'), (2, ""), (3, None)]).coalesce(
        1
    )
    (csv_path,) = Path(CsvStage(folder).write(df).folder.uri).glob("*.csv")
    assert csv_path.read_bytes().decode() == 'n;text\n1;"a;""б""\r\n"\n2;""\n3;\n'
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file, delimiter=";"))[1] == ["1", 'a;"б"\r\n']


def test_failed_or_empty_write_keeps_previous_extract(spark, folder):
    stage = CsvStage(folder)
    df = make_df(spark, SIMPLE_SCHEMA, [(1, "old")])
    stage.write(df)
    with pytest.raises(Exception, match="made to fail"):
        stage.write(with_failing_task(df))
    assert stage.write(df.limit(0), allow_empty=False) is None
    assert to_multiset(stage.current().read()) == to_multiset(df)


def test_export_overwrites_previous_export_with_same_name(spark, folder, tmp_path):
    source = {"warehouse": table(spark, "warehouse", [("w1", "old"), ("w2", "{new}")])}
    export_query(
        "SELECT * FROM {warehouse} WHERE name = 'old'", source, folder, "names"
    )
    export = export_query(
        "SELECT * FROM {warehouse} WHERE name = '{new}'", source, folder, "names"
    )
    assert to_multiset(export.read()) == to_multiset([("w2", "{new}")])
    assert not any("old" in file.read_text() for file in tmp_path.rglob("*.csv"))


def test_export_propagates_storage_errors(spark, folder, tmp_path):
    (tmp_path / "names").write_text("a file in the way")
    with pytest.raises(Exception, match="not a directory"):
        export_query("SELECT 1 AS a, 2 AS b", {}, folder, "names")


def test_extract_from_another_run_is_superseded_but_not_deleted(
    spark, folder, restart_process
):
    previous_extract = CsvStage(folder).write(
        make_df(spark, SIMPLE_SCHEMA, [(1, "old")])
    )
    restart_process()
    CsvStage(folder).write(make_df(spark, SIMPLE_SCHEMA, [(2, "new")]))
    assert to_multiset(CsvStage(folder).current().read()) == to_multiset([(2, "new")])
    assert previous_extract.files()


def test_resumed_run_deletes_only_its_own_staged_files(spark, folder, restart_process):
    df = make_df(spark, SIMPLE_SCHEMA, [(1, "a")])
    own_extract = CsvStage.of_run(folder, "ours").write(df)
    other_extract = CsvStage(folder / "theirs").write(df)
    restart_process()
    for name in ("ours", "theirs"):
        CsvStage.of_run(folder, name).clear()
    assert not own_extract.files()
    assert other_extract.files()
