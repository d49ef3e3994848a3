"""Tests for the CLI commands, run in-process with the shared test SparkSession."""

from __future__ import annotations

import shlex
from pathlib import Path
from unittest.mock import Mock

import pytest

from depotwise import cli
from depotwise.settings import CURRENT_PERIOD
from depotwise.sinks.csv_stage import CsvStage
from depotwise.sinks.table import StoredTable
from depotwise.sources.tables import open_tables
from tests.builders import at, table
from tests.compare import to_multiset
from tests.services import make_recording_service, read_logged_requests


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command, expanding ``@`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(shlex.split(command.replace("@", str(tmp_path))))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first.csv").write_text("name;n\n007;1\nб;2\n", "utf-8")
    return "--files @/inbox --schema 'n int, name string'"


def read_staged_csv(folder):
    return CsvStage(folder / "stage").current().read()


def test_exit_code_reflects_refresh_status(run, folder, small, awkward):
    assert run(f"dim-branch --source {small} --target @/dim --work @/run1") == 0
    published_rows = to_multiset(StoredTable(folder / "dim").read())
    assert (
        run(f"dim-branch --source {small} --target @/dim --work @/run2 --divisions 1")
        == 3
    )
    assert run(f"dim-branch --source {awkward} --target @/dim --work @/run3") == 4
    assert to_multiset(StoredTable(folder / "dim").read()) == published_rows


def test_fact_commands_accept_scope_and_run_time_options(run, folder, small):
    options = f"--source {small} --status repair --run-time 2023-03-05T21:30Z"
    assert run(f"ageing-extract {options} --stage @/stage") == 0
    assert {row.load_date for row in read_staged_csv(folder).collect()} == {
        at("2023-03-06 00:30")
    }
    assert run(f"fact {options} --branch none --target @/fact --work @/run") == 3


def test_export_report_and_transfer_commands(run, folder, tmp_path, awkward):
    (tmp_path / "q.sql").write_text(
        "SELECT id, :note AS note FROM {geo_region} WHERE id = 1"
    )
    assert (
        run(
            f"export --source {awkward} --query-file @/q.sql --parameter note=a=b --stage @/stage"
        )
        == 0
    )
    assert to_multiset(read_staged_csv(folder)) == to_multiset([(1, "a=b")])

    report_command = f"report plans.branches.stock_at_closed_branches --source {awkward} --stage @/stage"
    assert run(f"{report_command} --parameter today=2010-01-03") == 0
    assert {row.days_closed for row in read_staged_csv(folder).collect()} == {2}
    with pytest.raises(SystemExit, match="takes \\['today'\\]"):
        run(f"{report_command} --parameter tomorrow=2010-01-03")

    period_args = "--period 'low=id < 2' --period 'high=id >= 2'"
    assert (
        run(
            f"transfer --source {awkward} --table geo_region {period_args} --target @/t --work @/run"
        )
        == 0
    )
    assert StoredTable(folder / "t").read().count() == 4


def test_load_and_ingest_commands_are_idempotent(run, folder, inbox):
    expected = to_multiset([(1, "007"), (2, "б")])
    for attempt in "ab":
        assert run(f"load {inbox} --target @/t --work @/run1{attempt}") == 0
    assert run(f"load {inbox} --target @/t --work @/run2 --replace-where 'n = 2'") == 0
    assert to_multiset(StoredTable(folder / "t").read()) == expected
    for _ in range(2):
        assert run(f"ingest {inbox} --home @/ingest") == 0
    assert (
        to_multiset(
            StoredTable(folder / "ingest" / "records").read().select("n", "name")
        )
        == expected
    )


def test_transfer_by_period_and_replicate_commands(
    spark, run, folder, tmp_path, awkward
):
    period_args = "--period old=ts:..2023-01-01 --period rest=ts:2023-01-01..+null"
    source_args = f"--source {awkward} --work @/run"
    target_args = "--target @/t --monthly-by ts"
    assert (
        run(f"transfer {source_args} --table receipt_doc {period_args} {target_args}")
        == 0
    )
    assert to_multiset(StoredTable(folder / "t").read()) == to_multiset(
        open_tables(spark, awkward)["receipt_doc"]
    )

    (tmp_path / "q.sql").write_text("SELECT id FROM {geo_region} WHERE id = 1")
    selection_args = "--tables geo_region --query one=@/q.sql"
    assert (
        run(
            f"replicate {source_args} {selection_args} --target @/copies --stage @/stage"
        )
        == 0
    )
    assert to_multiset(
        read_staged_csv(folder).select("table_name", "row_count")
    ) == to_multiset([("geo_region", 4), ("geo_region", 4), ("one", 1)])


def test_stream_command_processes_available_data_and_stages_result(spark, run, folder):
    stock_df = table(
        spark, "stock", [{"period": CURRENT_PERIOD, "product_id": "p", "qty": 2}]
    )
    stock_df.write.parquet((folder / "inbox" / "stock").uri)
    assert run("stream stock-balance --inbox @/inbox --home @/job --stage @/stage") == 0
    assert to_multiset(
        read_staged_csv(folder).select("product_id", "qty")
    ) == to_multiset([("p", 2)])


def test_superseded_command_lists_folders_without_deleting_them(
    spark, run, folder, capsys
):
    for _ in range(2):
        StoredTable(folder, "id bigint").replace(spark.range(1))
    assert run("superseded @") == 0
    (superseded_path,) = capsys.readouterr().out.split()
    assert Path(superseded_path).is_dir()


def test_lookup_command_reads_token_from_environment(
    run, folder, tmp_path, awkward, monkeypatch
):
    # The URL and token are fake.
    mock_http_service = Mock(
        return_value=make_recording_service(tmp_path / "received"), timeout=30.0
    )
    monkeypatch.setattr(cli.options, "HttpService", mock_http_service)
    monkeypatch.setenv(cli.options.TOKEN_ENV_VAR, "made-up")
    service_args = "--service-url https://suppliers.invalid/ --timeout 5 --interval 0"
    assert (
        run(f"lookup --source {awkward} {service_args} --work @/run --stage @/stage")
        == 0
    )
    mock_http_service.assert_called_once_with(
        "https://suppliers.invalid/", "made-up", 5
    )
    assert (
        read_staged_csv(folder).dropna().count()
        == sum(map(len, read_logged_requests(tmp_path / "received")))
        > 0
    )
