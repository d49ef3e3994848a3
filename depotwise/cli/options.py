"""Shared CLI option groups and helpers that build objects from the parsed arguments."""

from __future__ import annotations

import inspect
import os
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from depotwise.lookup.client import LookupClient
from depotwise.lookup.pacing import RateLimit
from depotwise.lookup.service import HttpService
from depotwise.operators.quality import TableRules
from depotwise.periods import Period
from depotwise.settings import CENTRAL_DEPOT, FactScope, Operations
from depotwise.sinks.client_copy import ConnectionFactory, psycopg_connect
from depotwise.sinks.csv_stage import CsvStage
from depotwise.sinks.database import DatabaseTable
from depotwise.sinks.publish import Target
from depotwise.sinks.table import StoredTable
from depotwise.sources.database import Database
from depotwise.sources.landed_csv import Layout
from depotwise.storage import Folder

# Read secrets from environment variables, since command-line arguments are visible to other users.
PASSWORD_ENV_VAR = "DEPOTWISE_DATABASE_PASSWORD"
TOKEN_ENV_VAR = "DEPOTWISE_SERVICE_TOKEN"

PERIOD_HELP = "COLUMN:START..END, with either time left out or '+null' added; or a condition in SQL"

_PERIOD_PATTERN = re.compile(r"(\w+):([\dT:-]*)\.\.([\dT:-]*)(\+null)?")
_PARAM_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def add_source(command: ArgumentParser) -> None:
    command.add_argument(
        "--source",
        required=True,
        help="a folder of <table>.parquet, or catalog:<database>",
    )


def add_stage(command: ArgumentParser) -> None:
    command.add_argument(
        "--stage", required=True, help="folder that holds the staged extract"
    )


def build_csv_stage(spark: SparkSession, args: Namespace) -> CsvStage:
    return CsvStage(Folder(spark, args.stage))


def add_database_options(command: ArgumentParser, required: bool = False) -> None:
    command.add_argument("--database", required=required, metavar="JDBC_URL")
    command.add_argument(
        "--property",
        type=name_and_value,
        action="append",
        metavar="NAME=VALUE",
        help=f"a connection property such as user; the password is in {PASSWORD_ENV_VAR}",
    )


def build_database(spark: SparkSession, args: Namespace) -> Database:
    properties = dict(args.property or [])
    if PASSWORD_ENV_VAR in os.environ:
        properties["password"] = os.environ[PASSWORD_ENV_VAR]
    return Database(spark, args.database, properties)


def add_target(command: ArgumentParser) -> None:
    command.add_argument(
        "--target", required=True, help="a folder, or with --database a table"
    )
    command.add_argument(
        "--monthly-by", metavar="COLUMN", help="keep a folder's months apart"
    )
    add_database_options(command)
    command.add_argument(
        "--definition-file",
        type=Path,
        help="your own CREATE TABLE, run if the table is absent",
    )
    command.add_argument(
        "--connections",
        type=int,
        default=DatabaseTable.connections,
        help="that write side by side",
    )


def build_target(
    spark: SparkSession,
    args: Namespace,
    schema: StructType,
    rules: TableRules | None = None,
) -> Target:
    if not args.database:
        return StoredTable(Folder(spark, args.target), schema, args.monthly_by)
    ddl = args.definition_file and args.definition_file.read_text(encoding="utf-8-sig")
    table_options = {"definition": ddl, "connections": args.connections}
    return DatabaseTable.for_schema(
        build_database(spark, args), args.target, schema, rules, **table_options
    )


def add_work(command: ArgumentParser) -> None:
    command.add_argument(
        "--work", required=True, help="this run's own folder; reuse it to resume"
    )


def add_load(command: ArgumentParser) -> None:
    command.add_argument(
        "--replace-where", type=period_or_sql, metavar="PERIOD", help=PERIOD_HELP
    )
    command.add_argument(
        "--bulk", action="store_true", help="use the database's own bulk load"
    )
    command.add_argument(
        "--copy-dsn",
        help="with --bulk, executors stream to this PostgreSQL; needs psycopg",
    )


def build_connection_factory(args: Namespace) -> ConnectionFactory | None:
    return args.copy_dsn and psycopg_connect(
        args.copy_dsn, os.environ.get(PASSWORD_ENV_VAR)
    )


def add_scope(command: ArgumentParser) -> None:
    command.add_argument("--branch", default=CENTRAL_DEPOT.branch_id)
    command.add_argument("--status", default=CENTRAL_DEPOT.status_id)
    for field in fields(Operations):
        command.add_argument(f"--{field.name}-op", default=field.default)
    command.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="an ISO time with its zone; by default now",
    )


def build_fact_scope(args: Namespace) -> FactScope:
    operations = Operations(
        *(getattr(args, f"{field.name}_op") for field in fields(Operations))
    )
    return FactScope(args.branch, args.status, operations)


def add_service_options(command: ArgumentParser, required: bool = False) -> None:
    command.add_argument(
        "--service-url", required=required, help=f"its token: {TOKEN_ENV_VAR}"
    )
    command.add_argument(
        "--timeout", type=float, default=HttpService.timeout, metavar="SECONDS"
    )
    command.add_argument(
        "--interval", type=float, default=RateLimit.interval, metavar="SECONDS"
    )


def build_lookup_client(args: Namespace) -> LookupClient:
    service = HttpService(args.service_url, os.environ[TOKEN_ENV_VAR], args.timeout)
    return LookupClient(service, RateLimit(args.interval))


def add_file(command: ArgumentParser) -> None:
    command.add_argument("--files", required=True, help="folder of semicolon CSV files")
    command.add_argument(
        "--schema", required=True, help="the columns, as in 'id int, name string'"
    )
    command.add_argument(
        "--by-position", action="store_true", help="ignore the header's names"
    )
    command.add_argument(
        "--lossless",
        action="store_true",
        help='keep "" as empty text and fractions of seconds',
    )


def build_layout(args: Namespace) -> Layout:
    return Layout(StructType.fromDDL(args.schema), args.by_position, args.lossless)


def add_parameters(command: ArgumentParser) -> None:
    command.add_argument(
        "--parameter", type=name_and_value, action="append", metavar="NAME=VALUE"
    )


def parse_report_params(report: Callable, args: Namespace) -> dict[str, object]:
    """Parse the ``--parameter`` values, inferring each type from the report's default value."""
    types = {
        name: type(p.default)
        for name, p in inspect.signature(report).parameters.items()
    }
    parsers = {
        name: _PARAM_PARSERS[type_]
        for name, type_ in types.items()
        if type_ in _PARAM_PARSERS
    }
    raw_params = dict(args.parameter or [])
    if unknown := raw_params.keys() - parsers.keys():
        raise SystemExit(
            f"{report.__name__} takes {sorted(parsers)}, not {sorted(unknown)}"
        )
    return {name: parsers[name](text) for name, text in raw_params.items()}


def name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def period_or_sql(text: str) -> Period | str:
    if not (match := _PERIOD_PATTERN.fullmatch(text)):
        return text
    start, end = (
        datetime.fromisoformat(bound) if bound else None for bound in match.group(2, 3)
    )
    return Period(match[1], start, end, bool(match[4]))
