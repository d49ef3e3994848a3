"""Tests for the steps of the branch dimension refresh."""

from __future__ import annotations

from datetime import date

import pytest

from depotwise.jobs.dimension import (
    refresh_branch_dimension,
    quarantine_invalid_branches,
)
from depotwise.plans.branch_dimension import DIMENSION_CONSTRAINTS, build_dimension
from depotwise.sinks.table import StoredTable
from tests.builders import table
from tests.compare import to_multiset

VALID_BRANCH = {
    "id": 1,
    "territory_id": 10,
    "city_id": 1,
    "date_open_id": 2022013199,
    "source_id": bytes(16),
}
FUTURE_CLOSE_BRANCH = {**VALID_BRANCH, "id": 2, "date_close_id": 29991231}
UNREPORTED_BRANCH = {
    **VALID_BRANCH,
    "id": 3,
    "territory_id": 20,
    "date_open_id": 20220230,
}


@pytest.fixture
def sources(spark):
    def make_source_tables(*branches):
        return {
            "branch": table(spark, "branch", list(branches)),
            "territory": table(
                spark, "territory", [{"id2": 790, "id4": 10}, {"id2": 5, "id4": 20}]
            ),
            "city": table(spark, "city", [{"id": 1, "region_id": 1}]),
            "geo_region": table(spark, "geo_region", [(1, "Регион")]),
        }

    return make_source_tables


def test_valid_extract_is_published_and_staged_files_are_deleted(
    sources, folder, tmp_path
):
    tables = sources(VALID_BRANCH, FUTURE_CLOSE_BRANCH, UNREPORTED_BRANCH)
    result = refresh_branch_dimension(tables, folder / "dimension", folder / "run")
    assert (result.report.status, result.report.rows) == ("published", 2)
    published_df = (
        StoredTable(folder / "dimension")
        .read()
        .select("id_branch", "date_open", "is_open")
    )
    open_date = date(2022, 1, 31)
    assert to_multiset(published_df) == to_multiset(
        [(1, open_date, "Действующий"), (2, open_date, "Закрытый")]
    )
    assert not list(tmp_path.rglob("*.csv"))


@pytest.mark.parametrize(
    ("flaw", "detail"),
    [
        ({"id": 1}, "id_branch duplicate_key: 2"),
        ({"name": "я" * 51}, "branch_name too_long: 1"),
        ({"date_close_id": 0}, "date_close bad_date: 1"),
        ({"source_id": b"short"}, "source_id bad_guid: 1"),
    ],
)
def test_constraint_violation_blocks_load(sources, folder, tmp_path, flaw, detail):
    existing_df = build_dimension(sources(UNREPORTED_BRANCH))
    target = StoredTable(folder / "dimension", existing_df.schema)
    target.append(existing_df)
    result = refresh_branch_dimension(
        sources(VALID_BRANCH, FUTURE_CLOSE_BRANCH | flaw), target, folder / "run"
    )
    assert (result.report.status, result.report.detail) == ("blocked", detail)
    assert result.rows.count() == 2
    assert to_multiset(target.read()) == to_multiset(existing_df)
    assert list(tmp_path.rglob("*.csv"))


def test_empty_extract_skips_load(sources, folder):
    refresh_branch_dimension(
        sources(VALID_BRANCH), folder / "dimension", folder / "first"
    )
    result = refresh_branch_dimension(
        sources(VALID_BRANCH), folder / "dimension", folder / "second", [5]
    )
    assert result.report.status == "skipped"
    assert StoredTable(folder / "dimension").read().count() == 1


def test_stores_valid_branches_and_quarantines_invalid_ones(sources, folder):
    quarantined_df = quarantine_invalid_branches(
        sources(VALID_BRANCH, UNREPORTED_BRANCH),
        folder / "conformed",
        folder / "quarantine",
    )
    assert [
        row.id_branch for row in StoredTable(folder / "conformed").read().collect()
    ] == [1]
    assert quarantined_df.select("id_branch", "violations.rule").collect() == [
        (3, ["bad_date"])
    ]
