"""Tests for the defective-stock fact table (hand-computed cases) and its refresh job."""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest

from depotwise.jobs.fact import FactRefresh, stage_ageing_extract
from depotwise.lookup.client import LookupClient
from depotwise.lookup.pacing import SimulatedClock
from depotwise.operators import joins
from depotwise.plans import defect_fact
from depotwise.plans.defect_fact import FACT_SCHEMA, ageing_extract, with_suppliers
from depotwise.settings import CURRENT_PERIOD, REPORT_TIME, FactScope, Operations
from depotwise.sinks.csv_stage import CsvStage
from depotwise.sinks.table import StoredTable
from depotwise.sources.tables import open_tables
from tests.builders import make_response_body, at, make_df, write_tables
from tests.compare import to_multiset
from tests.services import make_recording_service, read_logged_requests

SCOPE = FactScope(
    "depot", "broken", Operations(intake="in", assess="op", approve="sog")
)
PRODUCT = str(uuid.UUID(int=1))
OLD_FACT_ROW = {"product": "from the last run"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = defaultdict(list)

    def add_item(
        amount,
        *defect_docs,
        receipts=(("in", "02-01 10:00"),),
        quantities=(1,),
        period=CURRENT_PERIOD,
    ):
        item_key = f"item {amount}"
        rows["stock"] += [
            (period, "depot", "broken", PRODUCT, item_key, None, amount, qty)
            for qty in quantities
        ]
        for op, time in receipts:
            rows["receipt_doc"].append((item_key + time, op, at(f"2023-{time}"), None))
            rows["receipt_line"].append((item_key + time, item_key))
        for number, (op, time, sn, posted) in enumerate(defect_docs):
            doc_id = f"{item_key} {number}"
            rows["defect_doc"].append(
                (doc_id, f"0{number}", op, at(f"2023-{time}"), posted, None)
            )
            rows["defect_line"].append((doc_id, item_key, sn, None))

    assessed_twice = [("op", "02-05", "OLD", 1), ("op", "02-10 14:05:09", "AB-1", 1)]
    add_item(100, *assessed_twice, ("sog", "02-20", "ZZ", 1))
    add_item(200, ("op", "02-28 23:59", "007", 1))
    add_item(300, ("op", "02-01 10:00", "AT RECEIPT", 1))
    add_item(400, ("op", "02-10", "NO RECEIPT", 1), receipts=())
    add_item(500, quantities=(1, -1))
    add_item(600, receipts=(("in", "02-01 10:00"), ("transfer", "02-15")))
    add_item(
        700,
        ("op", "02-11", "T1", 1),
        ("op", "02-11", "T2", 0),
        ("op", "02-12", "UNPOSTED", 0),
    )
    add_item(800, ("sog", "02-09", "FB", 1), ("op", "02-25", None, 1))
    add_item(900, period=at("2023-01-01"))
    return open_tables(spark, write_tables(tmp_path_factory.mktemp("fact"), rows))


@pytest.fixture(scope="module")
def extract(spark, tables):
    df = ageing_extract(tables, SCOPE, REPORT_TIME)
    return spark.createDataFrame(df.toArrow(), df.schema)


@pytest.fixture
def log(tmp_path):
    return tmp_path / "requests_received"


@pytest.fixture
def refresh(spark, tables, folder, log):
    target = StoredTable(folder / "fact", FACT_SCHEMA)
    target.append(make_df(spark, FACT_SCHEMA, [OLD_FACT_ROW]))
    client = LookupClient(make_recording_service(log), clock=SimulatedClock())
    return FactRefresh(tables, SCOPE, client.ask, target, folder / "run", REPORT_TIME)


def has_old_rows(refresh):
    return [row.product for row in refresh.target.read().collect()] == [
        OLD_FACT_ROW["product"]
    ]


def test_extract_computes_serial_age_and_amount(extract):
    assert to_multiset(
        extract.select("sum_with_out_vat", "serialnumber", "time_since_last_status")
    ) == to_multiset(
        [
            (100, "ab-1", 9),  # uses the latest document per operation
            (200, "007", 1),  # age is in calendar days; leading zeros are preserved
            (
                300,
                None,
                28,
            ),  # a document with the same timestamp as the receipt is ignored
            (400, None, None),  # all documents are ignored when there is no receipt
            (1200, None, 28),  # a second receipt line doubles the amount (join fan-out)
            (700, "t1", 18),  # a timestamp tie produces two rows...
            (700, "t2", 18),  # ...even if one of the documents is unposted
            (
                800,
                "fb",
                20,
            ),  # the approval sets the age although the assessment is newer
        ]
    )
    row = extract.filter("sum_with_out_vat = 100").first()
    assert row.doc_op == "Работа с браком 01 от 10.02.2023 14:05:09"
    assert (row.load_date, row.date_osnt) == (
        at("2023-03-01 00:30"),
        at("2023-02-01 10:00"),
    )


def test_disabling_receipt_fanout_avoids_double_counting(tables):
    rows = ageing_extract(tables, SCOPE, REPORT_TIME, receipt_fanout=False).collect()
    assert sorted(row.sum_with_out_vat for row in rows) == [
        100,
        200,
        300,
        400,
        600,
        700,
        700,
        800,
    ]


def test_supplier_join_matches_exact_keys_and_fans_out(spark, extract):
    body = make_response_body(
        *((PRODUCT, "007", name) for name in "aab"),
        (PRODUCT, "AB-1", "c"),
        (PRODUCT, None, "d"),
    )
    fact_df = with_suppliers(
        extract, make_df(spark, "status int, body string", [(200, body)])
    )
    assert fact_df.count() == extract.count() + 1
    matched_df = fact_df.select("serialnumber", "supplier_uuid").filter(
        "supplier_uuid IS NOT NULL"
    )
    assert to_multiset(matched_df) == to_multiset([("007", "a"), ("007", "b")])


def test_interrupted_run_resumes_without_repeating_extract_or_lookup(
    refresh, log, tmp_path, restart_process
):
    prepared_rows = to_multiset(refresh.prepare().read())
    restart_process()
    assert has_old_rows(refresh)

    result = replace(refresh, tables={}, run_time=REPORT_TIME + timedelta(days=1)).run()
    assert (result.report.status, result.report.rows) == ("published", 8)
    assert (
        to_multiset(refresh.target.read()) == to_multiset(result.rows) == prepared_rows
    )
    assert result.rows.filter("supplier_uuid IS NOT NULL").count() == 5
    assert len(read_logged_requests(log)) == 1
    assert not list(tmp_path.rglob("*.csv"))


def test_rerunning_completed_run_is_noop(refresh, log):
    first_result = refresh.run()
    rerun_result = replace(refresh, tables={}).run()
    assert rerun_result.report == first_result.report
    assert to_multiset(rerun_result.rows) == to_multiset(first_result.rows)
    assert len(read_logged_requests(log)) == 1


def test_malformed_supplier_guid_blocks_load(spark, refresh):
    calls_df = make_df(
        spark,
        "status int, body string",
        [(200, make_response_body((PRODUCT, "007", "no guid")))],
    )
    result = replace(refresh, suppliers=lambda keys, folder: calls_df).run()
    assert (result.report.status, result.report.detail) == (
        "blocked",
        "supplier_uuid bad_guid: 1",
    )
    assert result.rows.count() == 8
    assert has_old_rows(refresh)
    (quarantined_row,) = StoredTable(refresh.work / "quarantine").read().collect()
    assert quarantined_row.violations == [("supplier_uuid", "bad_guid", "no guid")]


def test_empty_extract_skips_lookup_and_load(refresh, log):
    result = replace(refresh, scope=FactScope("another branch")).run()
    assert (result.report.status, result.rows.count()) == ("skipped", 0)
    assert has_old_rows(refresh)
    assert read_logged_requests(log) == []


def test_empty_extract_stages_nothing_and_is_logged(tables, folder, caplog):
    assert (
        stage_ageing_extract(tables, FactScope("none"), REPORT_TIME, CsvStage(folder))
        is None
    )
    assert folder.names() == []
    assert "nothing staged" in caplog.text


def test_extract_is_unchanged_when_ties_exceed_fanout_threshold(
    tables, extract, monkeypatch
):
    for module in (joins, defect_fact):
        monkeypatch.setattr(module, "FANOUT", 1)
    assert to_multiset(ageing_extract(tables, SCOPE, REPORT_TIME)) == to_multiset(
        extract
    )
