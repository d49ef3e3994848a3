"""Tests for stored tables and the atomicity of their writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from depotwise.periods import Period
from depotwise.sinks.commits import (
    write_commit,
    get_latest_commit,
    list_unreferenced_folders,
)
from depotwise.sinks.keyed import KeyedTable, keep_latest_by_key
from depotwise.sinks.table import StoredTable
from tests.builders import at, with_failing_task, make_df
from tests.compare import to_multiset

SCHEMA = "period timestamp_ntz, n int"
JANUARY, FEBRUARY, MID_FEBRUARY, MARCH = map(
    at, ("2023-01-01", "2023-02-01", "2023-02-15", "2023-03-01")
)
ROWS = [
    (JANUARY, 1),
    (JANUARY, 1),
    (FEBRUARY, 2),
    (MID_FEBRUARY, 3),
    (MARCH, 4),
    (None, 5),
]
FROM_MID_FEBRUARY = "period >= TIMESTAMP_NTZ '2023-02-15'"


@pytest.fixture
def stored(spark, folder):
    table = StoredTable(folder / "отчёт за месяц", SCHEMA, monthly_by="period")
    assert table.append(make_df(spark, SCHEMA, ROWS)) == len(ROWS)
    return table


def test_create_if_absent_leaves_existing_table_unchanged(folder, stored):
    new_table = StoredTable(folder / "fresh", SCHEMA)
    assert new_table.create_if_absent()
    assert new_table.read().count() == 0
    assert not stored.create_if_absent()
    assert to_multiset(StoredTable(stored.location).read()) == to_multiset(ROWS)


def test_raises_on_schema_mismatch_or_missing_table(folder, stored):
    with pytest.raises(ValueError, match="holds"):
        StoredTable(stored.location, "n string").create_if_absent()
    with pytest.raises(FileNotFoundError):
        StoredTable(folder / "absent")


def test_append_resolves_columns_by_name(spark, stored):
    stored.append(
        make_df(
            spark, "extra string, n bigint, period timestamp_ntz", [("x", 9, MARCH)]
        )
    )
    assert to_multiset(stored.read()) == to_multiset([*ROWS, (MARCH, 9)])


def test_replace_where_overwrites_entire_period_without_rewriting_other_partitions(
    spark, stored
):
    january_files = [path for path in stored.read().inputFiles() if "=202301/" in path]
    for _ in range(2):
        assert (
            stored.replace_where(
                FROM_MID_FEBRUARY, make_df(spark, SCHEMA, [(MID_FEBRUARY, 9)])
            )
            == 1
        )
        assert to_multiset(stored.read()) == to_multiset(
            [*ROWS[:3], (MID_FEBRUARY, 9), (None, 5)]
        )
    assert january_files
    assert set(january_files) <= set(stored.read().inputFiles())


@pytest.mark.parametrize(
    ("period", "numbers", "files"),
    [
        (Period("period", FEBRUARY, MARCH), [2, 3], 1),
        (Period("period", end=MID_FEBRUARY), [1, 1, 2], 2),
        (Period("period", MARCH, or_null=True), [4, 5], 2),
    ],
)
def test_read_prunes_partitions_outside_period(stored, period, numbers, files):
    df = StoredTable(stored.location).read(period)
    assert (sorted(row.n for row in df.collect()), len(df.inputFiles())) == (
        numbers,
        files,
    )


def test_replace_where_reads_only_partially_overwritten_partition(spark, stored):
    # Corrupt the other partitions so that reading them would fail.
    for file in Path(stored.location.uri).rglob("*.parquet"):
        if not file.parent.name.endswith("202302"):
            file.write_bytes(b"no Parquet")
    period = Period("period", MID_FEBRUARY)
    stored.replace_where(period, make_df(spark, SCHEMA, [(MARCH, 9)]))
    assert to_multiset(stored.read(Period("period", FEBRUARY))) == to_multiset(
        [(FEBRUARY, 2), (MARCH, 9)]
    )
    assert set(stored.parts()) == {202301, 202302, 202303, None}


def test_replace_where_rejects_rows_outside_period(spark, stored):
    with pytest.raises(Exception, match="outside the period"):
        stored.replace_where(
            FROM_MID_FEBRUARY, make_df(spark, SCHEMA, [(MARCH, 9), (None, 9)])
        )
    assert to_multiset(stored.read()) == to_multiset(ROWS)


def test_failed_writes_leave_table_unchanged(spark, stored):
    failing_df = with_failing_task(make_df(spark, SCHEMA, [(MARCH, 9)]))
    write_operations = (
        stored.append,
        stored.replace,
        lambda df: stored.replace_where("n > 0", df),
    )
    for write in write_operations:
        with pytest.raises(Exception, match="made to fail"):
            write(failing_df)
    assert to_multiset(stored.read()) == to_multiset(ROWS)


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(stored):
    snapshot_df = stored.read()
    stored.replace(snapshot_df.filter(col("n") == 4))
    assert to_multiset(snapshot_df) == to_multiset(ROWS)
    assert to_multiset(stored.read()) == to_multiset([(MARCH, 4)])
    assert len(list_unreferenced_folders(stored.location)) == 1


def test_second_writer_from_same_base_commit_fails(folder):
    base_commit = get_latest_commit(folder)
    write_commit(folder, base_commit, ["first"])
    with pytest.raises(FileExistsError):
        write_commit(folder, base_commit, ["second"])
    assert get_latest_commit(folder).folders == ["first"]


def test_get_latest_commit_handles_many_commits(folder):
    for commit_number in range(70):
        assert (base_commit := get_latest_commit(folder)).number == commit_number
        write_commit(folder, base_commit, [])


def test_keyed_table_returns_same_rows_before_and_after_compaction(spark, folder):
    schema = "key string, version int, value string"
    table = KeyedTable(
        folder,
        schema,
        ["key"],
        keep_latest_by_key(["key"], ["version"]),
        rewrite_every=2,
    )
    table.merge(make_df(spark, schema, [("a", 1, "old"), (None, None, "first")]))
    table.merge(make_df(spark, schema, [("a", 3, None), (None, 1, "second")]))
    expected = to_multiset([("a", 3, None), (None, 1, "second")])
    assert to_multiset(table.read()) == expected
    assert table.stored.read().count() == 4

    table.merge(make_df(spark, schema, [("a", 2, "late")]))
    assert to_multiset(table.read()) == to_multiset(table.stored.read()) == expected


def test_keyed_table_retains_only_one_superseded_version(spark, folder):
    table = KeyedTable(folder, "id bigint", ["id"], DataFrame.distinct, rewrite_every=1)
    for row_count in range(1, 5):
        table.merge(spark.range(row_count))
    assert table.read().count() == 4
    assert len(list_unreferenced_folders(folder)) == 1


def test_small_batch_reads_and_rewrites_only_matching_bucket(spark, folder):
    table = KeyedTable(
        folder, "id bigint", ["id"], DataFrame.distinct, 1, bucket_rows=200
    )
    table.merge(spark.range(1000))
    files_before = set(table.stored.read().inputFiles())
    assert len(files_before) == table.stored.count == 10

    batch_df = make_df(spark, "id int", [(7,), (7,)])
    matched_df = table.read_for(batch_df)
    assert (to_multiset(matched_df), len(matched_df.inputFiles())) == (
        to_multiset([(7,)]),
        1,
    )
    table.merge(batch_df)
    assert files_before - set(table.stored.read().inputFiles()) == set(
        matched_df.inputFiles()
    )
    assert to_multiset(table.stored.read()) == to_multiset(spark.range(1000))


def test_keep_latest_by_key_breaks_ties_by_smallest_value_with_nulls_last(spark):
    expected_rows = [("a", 2, "b"), ("b", 2, None), (None, None, "")]
    dropped_rows = [
        ("a", 2, None),
        ("a", 2, "я"),
        ("a", 1, "a"),
        ("b", None, "a"),
        (None, None, "a"),
    ]
    df = make_df(
        spark,
        "key string, version int, value string",
        2 * (dropped_rows + expected_rows),
    )
    assert to_multiset(
        keep_latest_by_key(["key"], ["version"], then_least="value")(df)
    ) == to_multiset(expected_rows)
