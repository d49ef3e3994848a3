"""CLI command handlers. Commands that can be skipped or blocked return a status."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, datetime
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from depotwise.cli import options
from depotwise.jobs.database import BulkTarget
from depotwise.jobs.dimension import refresh_branch_dimension
from depotwise.jobs.fact import (
    FactRefresh,
    replay_recorded_responses,
    stage_ageing_extract,
)
from depotwise.jobs.folder_loads import append_folder, replace_from_folder
from depotwise.jobs.lookups import resolve_stock_suppliers
from depotwise.jobs.replication import compute_control_totals, replicate
from depotwise.jobs.transfer import TransferJob
from depotwise.plans import branch_dimension, defect_fact
from depotwise.sinks.commits import list_unreferenced_folders
from depotwise.sinks.csv_stage import CsvStage
from depotwise.sinks.publish import Status, full_refresh
from depotwise.sources.landing import LandingFolder
from depotwise.sources.sql_file import run_sql_file
from depotwise.sources.tables import open_tables
from depotwise.storage import Folder
from depotwise.streaming.daily_documents import DailyDocumentsJob
from depotwise.streaming.ingest import FileIngestJob
from depotwise.streaming.job import read_table_stream
from depotwise.streaming.latest_step import LatestStepJob
from depotwise.streaming.lookup_health import LookupHealthJob
from depotwise.streaming.overdue_approvals import OverdueApprovalsJob
from depotwise.streaming.stock_balance import StockBalanceJob
from depotwise.streaming.supplier_cache import SupplierCacheJob

STREAM_JOBS = {
    "daily-documents": DailyDocumentsJob,
    "latest-step": LatestStepJob,
    "lookup-health": LookupHealthJob,
    "overdue-approvals": OverdueApprovalsJob,
    "stock-balance": StockBalanceJob,
    "supplier-cache": SupplierCacheJob,
}


def run_dim_branch(spark: SparkSession, args: Namespace) -> Status:
    """Refresh the branch dimension."""
    tables = open_tables(spark, args.source)
    schema = branch_dimension.build_dimension(tables).schema
    target = options.build_target(
        spark, args, schema, branch_dimension.DIMENSION_CONSTRAINTS
    )
    work_dir = Folder(spark, args.work)
    return refresh_branch_dimension(
        tables, target, work_dir, args.divisions
    ).report.status


def run_ageing_extract(spark: SparkSession, args: Namespace) -> Status:
    """Stage one branch's ageing defective stock as CSV."""
    tables = open_tables(spark, args.source)
    staged = stage_ageing_extract(
        tables,
        options.build_fact_scope(args),
        args.run_time,
        options.build_csv_stage(spark, args),
    )
    return "published" if staged else "skipped"


def run_fact(spark: SparkSession, args: Namespace) -> Status:
    """Refresh the defective-stock fact table using the live service or recorded responses."""
    tables = open_tables(spark, args.source)
    if args.service_url:
        supplier_lookup = options.build_lookup_client(args).ask
    else:
        supplier_lookup = replay_recorded_responses(tables["landed_object"])
    schema = StructType.fromDDL(defect_fact.FACT_SCHEMA)
    target = options.build_target(spark, args, schema, defect_fact.FACT_CONSTRAINTS)
    work_dir = Folder(spark, args.work)
    job = FactRefresh(
        tables,
        options.build_fact_scope(args),
        supplier_lookup,
        target,
        work_dir,
        args.run_time,
    )
    return job.run().report.status


def run_lookup(spark: SparkSession, args: Namespace) -> None:
    """Look up the supplier of every serial number in current stock and stage the results."""
    tables = open_tables(spark, args.source)
    work_dir = Folder(spark, args.work)
    attempt_clients = [options.build_lookup_client(args)] * args.attempts
    options.build_csv_stage(spark, args).write(
        resolve_stock_suppliers(tables, attempt_clients, work_dir)
    )


def run_extract(spark: SparkSession, args: Namespace) -> Status:
    """Run a query on a source database and stage the result."""
    database = options.build_database(spark, args)
    query = args.query_file.read_text(encoding="utf-8-sig")
    if args.slice_column:
        df = database.query_in_slices(query, args.slice_column, args.slices)
    else:
        df = database.query(query)
    staged = options.build_csv_stage(spark, args).write(df, allow_empty=False)
    return "published" if staged else "skipped"


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL file against the source tables and stage the result."""
    df = run_sql_file(spark, args.query_file, args.source, dict(args.parameter or []))
    options.build_csv_stage(spark, args).write(df)


def run_transfer(spark: SparkSession, args: Namespace) -> None:
    """Copy a source table one period at a time via staged CSV."""
    source_df = open_tables(spark, args.source)[args.table]
    target = options.build_target(spark, args, source_df.schema)
    periods = {name: options.period_or_sql(text) for name, text in args.period}
    TransferJob(source_df, target, periods, Folder(spark, args.work)).run()


def run_replicate(spark: SparkSession, args: Namespace) -> None:
    """Replicate source tables and query results via staged CSV, then stage their control totals."""
    tables = open_tables(spark, args.source)
    sources = {name: tables[name] for name in args.tables}
    sources |= {
        name: run_sql_file(spark, Path(file), tables, {}) for name, file in args.query
    }
    target_dir = Folder(spark, args.target)
    work_dir = Folder(spark, args.work)
    replicas = replicate(sources, target_dir, work_dir, compressed=True)
    options.build_csv_stage(spark, args).write(compute_control_totals(replicas))


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of CSV files of any size, appending each file once or overwriting a period."""
    landing = LandingFolder(Folder(spark, args.files))
    layout = options.build_layout(args)
    target = options.build_target(spark, args, layout.schema)
    work_dir = Folder(spark, args.work)
    if args.bulk:
        target = BulkTarget(
            target,
            CsvStage.of_run(work_dir, "bulk"),
            options.build_connection_factory(args),
        )
    if args.replace_where:
        replace_from_folder(
            landing, layout, target, args.replace_where, work_dir / "quarantine"
        )
    else:
        append_folder(landing, layout, target, work_dir / "quarantine")


def run_load_stage(spark: SparkSession, args: Namespace) -> Status:
    """Load a staged extract by appending it or overwriting a period, then clear the stage."""
    stage = options.build_csv_stage(spark, args)
    if (staged := stage.current()) is None:
        return "skipped"
    target = options.build_target(spark, args, staged.schema)
    target.create_if_absent()
    if args.bulk:
        target.bulk_load(
            staged, args.replace_where, connect=options.build_connection_factory(args)
        )
    elif args.replace_where:
        target.replace_where(args.replace_where, staged.read())
    else:
        target.append(staged.read())
    stage.clear()
    return "published"


def run_refresh(spark: SparkSession, args: Namespace) -> Status:
    """Overwrite a table with a staged extract unless the extract is empty, then clear the stage."""
    stage = options.build_csv_stage(spark, args)
    if (staged := stage.current()) is None:
        return "skipped"
    report = full_refresh(
        options.build_target(spark, args, staged.schema), staged.read()
    )
    stage.clear()
    return report.status


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the CSV files that have landed since the last run, each exactly once."""
    landing = LandingFolder(Folder(spark, args.files))
    FileIngestJob(Folder(spark, args.home), landing, options.build_layout(args)).drain()


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until all available Parquet files have been processed."""
    job_cls = STREAM_JOBS[args.job]
    job_dir = Folder(spark, args.home)
    input_dir = Folder(spark, args.inbox)
    if job_cls is not OverdueApprovalsJob:
        job = job_cls(job_dir)
    elif args.source:
        job = job_cls(
            job_dir, open_tables(spark, args.source)["defect_doc"], datetime.now(UTC)
        )
    else:
        raise SystemExit(f"{args.job} needs --source")
    job.catch_up(
        {name: read_table_stream(input_dir / name, name) for name in job.inputs}
    )
    if args.stage:
        options.build_csv_stage(spark, args).write(job.result())


def run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the data folders that a table or stage no longer references, without deleting them."""
    for folder in list_unreferenced_folders(Folder(spark, args.location)):
        print(folder.uri)


def run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit or model and stage the result as CSV."""
    report_fn = resolve_name(f"depotwise.{args.name}")
    df = report_fn(spark, args.source, **options.parse_report_params(report_fn, args))
    options.build_csv_stage(spark, args).write(df)
