"""Command-line interface with one subcommand per job, intended to be run by a scheduler.

The exit status is 0 on success, 1 on failure, 3 if the load was skipped because the extract was
empty, and 4 if the load was blocked by a constraint violation.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from pathlib import Path

from depotwise.cli import commands
from depotwise.cli.options import (
    PERIOD_HELP,
    add_database_options,
    add_file,
    add_load,
    add_parameters,
    add_scope,
    add_service_options,
    add_source,
    add_stage,
    add_target,
    add_work,
    name_and_value,
)
from depotwise.session import build_session
from depotwise.settings import REPORTED_DIVISIONS
from depotwise.sinks.publish import LoadFailed, Status
from depotwise.sources.tables import SCHEMAS
from depotwise.storage import delete_scratch_folders

EXIT_STATUS: dict[Status, int] = {
    "published": 0,
    "failed": 1,
    "skipped": 3,
    "blocked": 4,
}

_OPTION_DEPENDENCIES = {
    "bulk": "database",
    "definition_file": "database",
    "copy_dsn": "bulk",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    for option, dependency in _OPTION_DEPENDENCIES.items():
        if getattr(args, option, None) and not getattr(args, dependency):
            parser.error(f"--{option} needs --{dependency}".replace("_", "-"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("depotwise").setLevel(logging.INFO)
    spark = build_session(f"depotwise {args.command}")
    try:
        return EXIT_STATUS[args.run(spark, args) or "published"]
    except LoadFailed as exc:
        return EXIT_STATUS[exc.report.status]
    finally:
        delete_scratch_folders()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="depotwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    command = add_command(
        "dim-branch", commands.run_dim_branch, add_source, add_target, add_work
    )
    command.add_argument("--divisions", type=int, nargs="+", default=REPORTED_DIVISIONS)

    add_command(
        "ageing-extract", commands.run_ageing_extract, add_source, add_scope, add_stage
    )

    command = add_command(
        "fact", commands.run_fact, add_source, add_scope, add_target, add_work
    )
    add_service_options(command)

    command = add_command(
        "lookup", commands.run_lookup, add_source, add_work, add_stage
    )
    add_service_options(command, required=True)
    command.add_argument(
        "--attempts", type=int, default=1, help="how often to ask about a key"
    )

    command = add_command("extract", commands.run_extract, add_stage)
    add_database_options(command, required=True)
    command.add_argument("--query-file", type=Path, required=True)
    command.add_argument(
        "--slice-column", help="read side by side in slices of this column"
    )
    command.add_argument("--slices", type=int, default=8)

    command = add_command(
        "export", commands.run_export, add_source, add_stage, add_parameters
    )
    command.add_argument("--query-file", type=Path, required=True)

    command = add_command(
        "transfer", commands.run_transfer, add_source, add_target, add_work
    )
    command.add_argument("--table", choices=SCHEMAS, required=True)
    command.add_argument(
        "--period",
        type=name_and_value,
        action="append",
        required=True,
        metavar="NAME=PERIOD",
        help=PERIOD_HELP,
    )

    command = add_command(
        "replicate", commands.run_replicate, add_source, add_work, add_stage
    )
    command.add_argument(
        "--target", required=True, help="folder for a table of each name"
    )
    command.add_argument("--tables", choices=SCHEMAS, nargs="*", default=list(SCHEMAS))
    command.add_argument(
        "--query",
        type=name_and_value,
        action="append",
        default=[],
        metavar="NAME=SQL_FILE",
    )

    add_command("load", commands.run_load, add_file, add_target, add_work, add_load)
    add_command("load-stage", commands.run_load_stage, add_stage, add_target, add_load)
    add_command("refresh", commands.run_refresh, add_stage, add_target)

    command = add_command("ingest", commands.run_ingest, add_file)
    command.add_argument(
        "--home", required=True, help="folder for the table and the progress"
    )

    command = add_command("stream", commands.run_stream)
    command.add_argument("job", choices=commands.STREAM_JOBS)
    command.add_argument(
        "--inbox", required=True, help="folder with a subfolder per input table"
    )
    command.add_argument(
        "--home", required=True, help="folder for the tables and the progress"
    )
    command.add_argument("--source", help="the fixed tables, for overdue-approvals")
    command.add_argument("--stage", help="also stage the job's result there")

    command = add_command("superseded", commands.run_superseded)
    command.add_argument("location", help="a stored table or a stage")

    command = add_command(
        "report", commands.run_report, add_source, add_stage, add_parameters
    )
    command.add_argument(
        "name", help="a report's function, such as plans.workflow.workflow_funnel"
    )
    return parser
