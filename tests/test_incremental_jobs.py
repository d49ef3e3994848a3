"""Tests for incremental jobs: reruns, restarts and late-arriving data."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from depotwise.functions.dates import timestamp_ntz_literal
from depotwise.jobs.ageing import rebuild_age_history, refresh_current_ageing
from depotwise.jobs.document_replica import DocumentReplica
from depotwise.jobs.item_status import ItemStatusTable
from depotwise.jobs.product_history import ProductHistory
from depotwise.jobs.transfer import TransferJob
from depotwise.settings import REPORT_DATE
from depotwise.sinks.table import StoredTable
from depotwise.sources.tables import open_tables
from tests.builders import at, make_csv_files_df, with_failing_task, make_df, table
from tests.compare import to_multiset


def test_restarted_transfer_resumes_from_staged_period(
    spark, folder, tmp_path, restart_process
):
    schema = "n int, text string"
    source_df = make_df(spark, schema, [(1, "007"), (1, "007"), (2, ""), (None, None)])
    periods = {"one": "n = 1", "two": "n = 2", "rest": "n > 2 OR n IS NULL"}
    job = TransferJob(
        source_df, StoredTable(folder / "target", schema), periods, folder / "run"
    )
    job.load("one")
    job.stage("two")
    assert list(tmp_path.rglob("*.csv"))

    restart_process()
    restarted_job = replace(job, source=source_df.filter("n IS NULL"))
    assert restarted_job.run() == {"one": 2, "two": 1, "rest": 1}
    replace(job, work=folder / "rerun").run()
    assert to_multiset(job.target.read()) == to_multiset(source_df)
    assert not list(tmp_path.rglob("*.csv"))


def test_upsert_keeps_latest_document_change_regardless_of_merge_order(spark, folder):
    # The third file is deliberately invalid and should be quarantined.
    files_df = make_csv_files_df(
        spark,
        "doc_id;op\nchanged;older\nnew;inserted\n",
        "doc_id;op\nchanged;first\nchanged;\n;no id\n",
        "doc_id;posted\nkept;1\nkept;0.5\n",
    )
    replica = DocumentReplica(folder / "replica")
    replica.seed(
        table(
            spark,
            "defect_doc",
            [{"doc_id": d, "op": "seed"} for d in ("kept", "changed")] * 2,
        )
    )
    expected = to_multiset(
        [("kept", "seed", None), ("changed", None, 2), ("new", "inserted", 1)]
    )
    for batch_df in (
        files_df.filter("object_id > 1"),
        files_df.filter("object_id = 1"),
        files_df,
    ):
        replica.merge_files(batch_df, folder / "quarantine")
    with pytest.raises(Exception, match="made to fail"):
        replica.merge_files(with_failing_task(files_df), folder / "failed")
    assert to_multiset(replica.read().select("doc_id", "op", "object_id")) == expected
    assert (
        StoredTable(folder / "quarantine" / "refused_files").read().first().bad_value
        == "0.5"
    )
    assert (
        StoredTable(folder / "quarantine" / "without_id").read().first().op == "no id"
    )


def test_late_catalog_file_splits_version_and_replay_is_idempotent(spark, folder):
    files_df = make_csv_files_df(
        spark, *(f"product_id;name\np;{name}\n" for name in ("a", "", "a", "a"))
    )
    history = ProductHistory(folder / "history")
    history.merge_files(files_df.filter("object_id <> 2"), folder / "quarantine")
    jan_1, jan_2, jan_3 = (at(f"2023-01-0{day}") for day in (1, 2, 3))
    assert to_multiset(history.read()) == to_multiset(
        [("p", 1, "a", None, jan_1, None)]
    )
    for batch_df in (files_df.filter("object_id = 2"), files_df):
        history.merge_files(batch_df, folder / "quarantine")
        assert to_multiset(history.read().drop("product_id", "code")) == to_multiset(
            [(1, "a", jan_1, jan_2), (2, None, jan_2, jan_3), (3, "a", jan_3, None)]
        )


def test_later_file_with_same_timestamp_can_revert_version(spark, folder):
    files_df = make_csv_files_df(
        spark, *(f"product_id;name\np;{name}\n" for name in "aba")
    )
    history = ProductHistory(folder / "history")
    history.merge_files(files_df.filter("object_id < 3"), folder / "quarantine")
    assert history.read().count() == 2
    correction_df = files_df.filter("object_id = 3").withColumn(
        "landed_at", timestamp_ntz_literal(at("2023-01-02"))
    )
    history.merge_files(correction_df, folder / "quarantine")
    assert to_multiset(history.read()) == to_multiset(
        [("p", 1, "a", None, at("2023-01-01"), None)]
    )


def test_update_recomputes_only_items_with_new_headers(spark, folder):
    early_arrival = at("2023-01-10")
    late_arrival = at("2023-02-10")
    receipt_docs = [
        ("r1", "intake", at("2023-01-01"), None),
        ("r2", "intake", at("2023-01-06"), late_arrival),
    ]
    receipt_lines = [
        ("r1", "voided"),
        ("r1", "untouched"),
        ("r2", "voided"),
        ("r2", "new"),
    ]
    tables = {
        "receipt_doc": table(spark, "receipt_doc", receipt_docs),
        "receipt_line": table(spark, "receipt_line", receipt_lines),
        "defect_doc": table(
            spark,
            "defect_doc",
            [("d", "1", "assess", at("2023-01-05"), 1, early_arrival)],
        ),
        "defect_line": table(
            spark, "defect_line", [("d", item, None, None) for _, item in receipt_lines]
        ),
    }
    status_table = ItemStatusTable(folder)
    status_table.build(tables, at("2023-02-01"))
    for _ in range(2):
        ItemStatusTable(folder).update(tables)
        assert to_multiset(
            status_table.read().select("item_key", "assessed", "change")
        ) == to_multiset(
            [
                ("untouched", at("2023-01-05"), "unchanged"),
                ("voided", None, "updated"),
                ("new", None, "inserted"),
            ]
        )
        assert StoredTable(folder).read().count() == 4


def test_update_processes_new_header_with_null_arrival_time(spark, folder, empty):
    status_table = ItemStatusTable(folder)
    tables = dict(open_tables(spark, empty))
    status_table.build(tables, at("2023-02-01"))
    tables["receipt_doc"] = table(
        spark, "receipt_doc", [("r", "intake", at("2023-01-01"), None)]
    )
    tables["receipt_line"] = table(spark, "receipt_line", [("r", "item")])
    status_table.update(tables)
    assert to_multiset(status_table.read()) == to_multiset(
        [("item", at("2023-01-01"), None, None, "inserted")]
    )


def test_empty_holdings_do_not_overwrite_ageing_table(spark, folder, awkward, empty):
    rows_before = to_multiset(
        refresh_current_ageing(open_tables(spark, awkward), folder, REPORT_DATE).read()
    )
    assert rows_before
    assert (
        to_multiset(
            refresh_current_ageing(
                open_tables(spark, empty), folder, REPORT_DATE
            ).read()
        )
        == rows_before
    )


def test_age_history_rebuild_overwrites_only_given_period(
    spark, folder, awkward, empty
):
    period = at("2023-01-01")
    full_df = rebuild_age_history(open_tables(spark, awkward), folder).read()
    without_period_df = rebuild_age_history(
        open_tables(spark, empty), folder, period
    ).read()
    assert (
        to_multiset(without_period_df)
        == to_multiset(full_df.filter(col("period") != lit(str(period))))
        != to_multiset(full_df)
    )
    restored_df = rebuild_age_history(
        open_tables(spark, awkward), folder, period
    ).read()
    assert to_multiset(restored_df) == to_multiset(full_df)
