"""Tests for streaming jobs, which are stopped and restarted between input batches."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from depotwise.settings import CURRENT_PERIOD, REPORT_TIME
from depotwise.streaming.daily_documents import DailyDocumentsJob
from depotwise.streaming.job import read_table_stream
from depotwise.streaming.latest_step import LatestStepJob
from depotwise.streaming.lookup_health import LookupHealthJob
from depotwise.streaming.overdue_approvals import OverdueApprovalsJob
from depotwise.streaming.stock_balance import StockBalanceJob
from depotwise.streaming.supplier_cache import SupplierCacheJob
from tests.builders import make_response_body, at, table
from tests.compare import to_multiset


@pytest.fixture
def deliver(spark, folder):
    """Provide a helper that writes input rows, runs a job on them and returns its result."""

    def run_job(job, **rows_by_table):
        input_folders = {
            name: (folder / "inbox" / name).create() for name in job.inputs
        }
        for name, rows in rows_by_table.items():
            single_partition_df = table(spark, name, rows).coalesce(1)
            single_partition_df.write.mode("append").parquet(input_folders[name].uri)
        job.catch_up(
            {
                name: read_table_stream(input_folder, name)
                for name, input_folder in input_folders.items()
            }
        )
        return to_multiset(job.result())

    return run_job


def crash_after_next_batch(job):
    """Make the job fail after writing its next batch but before checkpointing its progress."""

    def apply_and_crash(batch_df, batch_id):
        del job.apply
        job.apply(batch_df, batch_id)
        raise InterruptedError

    job.apply = apply_and_crash
    return pytest.raises(StreamingQueryException, match="InterruptedError")


def make_supplier_call(object_id, timestamp, status=200, body=None):
    return object_id, "supplier", timestamp, status, None, body


def test_stock_balance_is_dropped_at_zero_and_can_reappear(folder, deliver):
    def make_stock_row(qty, period=CURRENT_PERIOD):
        return {"period": period, "product_id": "p", "qty": qty}

    job = StockBalanceJob(folder / "job")
    assert deliver(
        job,
        stock=[
            make_stock_row(1),
            make_stock_row(1),
            make_stock_row(7, at("2023-01-01")),
        ],
    ) == to_multiset([(None, None, "p", 2, None, 2)])
    assert deliver(job, stock=[make_stock_row(-2)]) == to_multiset([])
    assert deliver(StockBalanceJob(job.home), stock=[make_stock_row(5)]) == to_multiset(
        [(None, None, "p", 5, None, 4)]
    )


def test_document_is_counted_once_after_crash_and_redelivery(folder, deliver):
    day = at("2023-01-01")
    on_time_doc = ("a", "1", "assess", day, 1, day + timedelta(hours=24))
    future_dated_doc = ("b", "2", "assess", at("2030-01-01"), 0, day)
    late_doc = (
        "c",
        "3",
        "assess",
        day,
        None,
        day + timedelta(hours=24, microseconds=1),
    )
    job = DailyDocumentsJob(folder / "job")
    with crash_after_next_batch(job):
        deliver(job, defect_doc=[on_time_doc, on_time_doc, future_dated_doc])
    assert deliver(job, defect_doc=[on_time_doc, late_doc]) == to_multiset(
        [(date(2023, 1, 1), "assess", 2, 1, 1), (date(2030, 1, 1), "assess", 1, 0, 0)]
    )


def test_unmatched_lines_are_buffered_until_header_arrives(folder, deliver):
    event_time = at("2023-01-01")
    job = LatestStepJob(folder / "job")
    doc_serials = [("d1", "one"), ("d2", None), ("d2", "z"), ("d3", "")]
    lines = [(doc_id, "k", sn, None) for doc_id, sn in doc_serials]
    first_result = deliver(
        job, defect_doc=[("d1", "1", "assess", event_time, 1, None)], defect_line=lines
    )
    assert first_result == to_multiset([("k", "assess", "d1", "1", event_time, "one")])
    assert job.waiting_lines.read().count() == 3

    headers = [
        ("d2", "2", "assess", event_time, 1, None),
        ("d3", "3", "assess", event_time, None, None),
    ]
    with crash_after_next_batch(job):
        deliver(job, defect_doc=headers)
    assert deliver(job, defect_line=[("d2", "k", "a", None)]) == to_multiset(
        [("k", "assess", "d2", "2", event_time, "a")]
    )
    assert job.waiting_lines.read().count() == 0


def test_late_lines_retract_and_restore_overdue_approval(spark, folder, deliver):
    doc_times = {
        "assess": at("2022-06-01"),
        "approve": at("2022-07-01"),
        "earlier": at("2022-05-31"),
    }
    headers = [
        (doc_id, "1", "approve" if doc_id == "approve" else "assess", ts, 1, None)
        for doc_id, ts in doc_times.items()
    ]
    job = OverdueApprovalsJob(
        folder / "job", table(spark, "defect_doc", headers), REPORT_TIME
    )

    def deliver_line(doc_id):
        return deliver(job, defect_line=[(doc_id, "k", None, None)])

    assert deliver_line("assess") == to_multiset(
        [("k", doc_times["assess"], doc_times["approve"], None)]
    )
    assert deliver_line("approve") == to_multiset([])
    assert deliver_line("earlier") == to_multiset(
        [("k", doc_times["earlier"], at("2022-06-30"), doc_times["approve"])]
    )


def test_older_response_does_not_overwrite_newer_cache_entry(folder, deliver):
    older_time = at("2022-01-01")
    newer_time = at("2023-01-01")
    job = SupplierCacheJob(folder / "job")
    # The second response body is deliberately malformed.
    calls = [
        make_supplier_call(
            1, newer_time, body=make_response_body(("p", "ЁЖ", "c"), ("p", "ёж", "b"))
        ),
        make_supplier_call(2, newer_time, body="[{"),
    ]
    deliver(job, landed_object=calls)
    result = deliver(
        job,
        landed_object=[
            make_supplier_call(
                3, older_time, body=make_response_body(("p", "ёж", "a"))
            ),
            calls[1],
        ],
    )
    assert result == to_multiset([("p", "ёж", "b", newer_time, older_time)])
    assert to_multiset(job.unreadable.read()) == to_multiset([(2, newer_time, "[{")])


def test_late_call_merges_two_sessions_across_midnight(folder, deliver):
    before_midnight, gap_time, after_midnight = map(
        at, ("2022-12-31 23:58:30", "2022-12-31 23:59:30", "2023-01-01 00:00:30")
    )
    job = LookupHealthJob(folder / "job")
    calls = [
        make_supplier_call(1, before_midnight, 429),
        make_supplier_call(2, after_midnight, None),
        make_supplier_call(3, after_midnight),
    ]
    assert deliver(job, landed_object=calls) == to_multiset(
        [
            (before_midnight, before_midnight, 1, 1, 1, 0),
            (after_midnight, after_midnight, 2, 1, 0, 1),
        ]
    )
    merged_sessions = deliver(
        job, landed_object=[make_supplier_call(4, gap_time), calls[0]]
    )
    assert merged_sessions == to_multiset(
        [(before_midnight, after_midnight, 4, 2, 1, 1)]
    )


def test_session_can_span_multiple_days(folder, deliver):
    call_times = [
        at("2023-01-01 12:00") + timedelta(minutes=n) for n in range(3 * 24 * 60)
    ]
    result = deliver(
        LookupHealthJob(folder / "job"),
        landed_object=[
            make_supplier_call(*id_and_time) for id_and_time in enumerate(call_times)
        ],
    )
    assert result == to_multiset(
        [(call_times[0], call_times[-1], len(call_times), 0, 0, 0)]
    )


def backdate_files(*files):
    old_mtime = (datetime.now() - timedelta(days=45)).timestamp()
    for file in files:
        os.utime(file, (old_mtime, old_mtime))


def test_table_stream_ingests_files_regardless_of_age(spark, folder, tmp_path, deliver):
    job = StockBalanceJob(folder / "job")
    rows = [{"period": CURRENT_PERIOD, "qty": 1}]
    deliver(job, stock=rows)
    table(spark, "stock", rows).write.parquet(str(tmp_path / "inbox" / "stock" / "old"))
    backdate_files(*(tmp_path / "inbox" / "stock" / "old").iterdir())
    for _ in range(2):
        assert deliver(job) == to_multiset([(None, None, None, 2, None, 2)])
