"""Tests for parsing, validating and loading landed CSV files. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from depotwise.drilldown.staging import feed_with_inferred_types
from depotwise.jobs.inference import load_inferred
from depotwise.sources.landed_csv import (
    Layout,
    bad_records,
    split_records,
    parse_valid_records,
)
from tests.builders import at, make_csv_files_df
from tests.compare import to_multiset


@pytest.fixture
def layout(spark):
    return Layout(StructType.fromDDL("name string, code string, n int"))


def values(records_df):
    return to_multiset(records_df.select("name", "code", "n"))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_split_records_round_trips_csv_writer_output(spark, ending):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('";\n\r\\ aё', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(2000)
    ]
    records.append(['"' * 100_000, "x" * 300_000, "\n" * 100_000])
    body = io.StringIO()
    csv.writer(body, delimiter=";", lineterminator=ending).writerows(
        [["a", "b", "c"], *records]
    )
    parsed_rows = (
        split_records(make_csv_files_df(spark, body.getvalue()))
        .orderBy("record_no")
        .collect()
    )
    assert [row.fields for row in parsed_rows] == [
        [text or None for text in row] for row in records
    ]


def test_unescaped_quote_invalidates_only_its_own_record(spark):
    records = split_records(
        make_csv_files_df(spark, 'name;n\n24" tv;1\nradio;2\n"a\nb";3\n')
    ).collect()
    assert [row.fields for row in records] == [None, ["radio", "2"], ["a\nb", "3"]]


def test_fields_map_to_columns_by_name_or_position(spark, layout):
    files_df = make_csv_files_df(
        spark, "code;name;n\n007; NA;1.0\n", "name;comment\nb;x\n", "name\n", "", None
    )
    positional_layout = Layout(layout.schema, by_position=True)
    assert values(parse_valid_records(files_df, layout)) == to_multiset(
        [(" NA", "007", 1), ("b", None, None)]
    )
    assert values(parse_valid_records(files_df, positional_layout)) == to_multiset(
        [("007", " NA", 1)]
    )


def test_bad_records_include_record_number_and_reason(spark):
    layout = Layout(StructType.fromDDL("a int, b int"))
    body = 'b;a\n1;2\n\n"1\n";x\n1\n1;2;3\n"1"2;3\n1;x\n"open;1\n2;3\n'
    files_df = make_csv_files_df(spark, body)
    assert to_multiset(
        bad_records(files_df.union(files_df), layout).drop("object_id")
    ) == to_multiset(
        [
            (2, "value", "b", "1\n"),
            (3, "structure", None, None),
            (4, "structure", None, None),
            (5, "structure", None, None),
            (6, "value", "a", "x"),
            (7, "structure", None, None),
        ]
    )


def test_schema_inference_scans_all_values(spark, folder):
    bodies = (
        "int;big;point;time;text;none\n" + "-007;1;1;2023-01-31 14:05:09;1;\n" * 500,
        f"text;big;point;Text;a.b;\nNA;{2**63};1.0;5;6;7\n",
        "only_in_header\n",
    )
    files_df = make_csv_files_df(spark, *bodies).withColumn("feed", lit("mixed"))
    loaded_feed = load_inferred(files_df, folder)["mixed"]
    assert to_multiset(loaded_feed.summary().drop("feed")) == to_multiset(
        [
            ("int", "bigint", 501, 1),
            ("big", "double", 501, 0),
            ("point", "double", 501, 0),
            ("time", "timestamp", 501, 1),
            ("text", "string", 501, 0),
            ("none", "string", 501, 501),
            ("only_in_header", "string", 501, 501),
            *((name, "bigint", 501, 500) for name in ("Text", "a.b", "")),
        ]
    )
    assert dict(loaded_feed.table.read().dtypes)["time"] == "timestamp_ntz"


def test_schema_inference_drops_leading_zeros_from_codes(spark):
    landed_df = make_csv_files_df(spark, "code;product_id\n007;p\n").withColumn(
        "feed", lit("product")
    )
    products_df = feed_with_inferred_types(
        spark, {"landed_object": landed_df}, "product"
    )
    assert to_multiset(products_df) == to_multiset([("p", None, 7)])
    assert (
        feed_with_inferred_types(spark, {"landed_object": landed_df}, "stock").count()
        == 0
    )
