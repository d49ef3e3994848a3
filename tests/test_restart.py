"""Tests for resuming a run in a separate process."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import depotwise
from depotwise.jobs.transfer import TransferJob
from depotwise.sinks.csv_stage import CsvStage
from depotwise.sinks.table import StoredTable
from depotwise.sources.tables import SCHEMAS, open_tables
from tests.compare import to_multiset


def run_in_subprocess(*args: object) -> None:
    """Run a depotwise CLI command in a subprocess with its own Spark session."""
    result = subprocess.run(
        [sys.executable, "-m", "depotwise", *map(str, args)],
        cwd=Path(depotwise.__file__).parents[1],
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr


def test_second_process_loads_and_cleans_up_only_the_runs_staged_files(
    spark, folder, small
):
    cities_df = open_tables(spark, small)["city"]
    work_dir = folder / "run"
    target = StoredTable(folder / "target", SCHEMAS["city"])
    # Stage only a subset of the rows, so the target shows whether the period was re-exported.
    subset_df = cities_df.filter("id % 2 = 0")
    job_export = TransferJob(
        subset_df, target, {"all": "id IS NOT NULL"}, work_dir
    ).stage("all")
    unrelated_export = CsvStage(work_dir / "theirs").write(cities_df)
    assert job_export.files()

    location_args = ("--source", small, "--target", target.name, "--work", work_dir.uri)
    run_in_subprocess(
        "transfer", *location_args, "--table", "city", "--period", "all=id IS NOT NULL"
    )
    assert to_multiset(target.read()) == to_multiset(subset_df)
    assert not job_export.files()
    assert unrelated_export.files()
