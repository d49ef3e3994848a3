"""Weekly refresh of the branch dimension."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from depotwise.operators.quality import VIOLATIONS_COL, get_valid_rows, get_invalid_rows
from depotwise.plans.branch_dimension import build_validated_dimension
from depotwise.settings import REPORTED_DIVISIONS
from depotwise.sinks.csv_stage import CsvStage
from depotwise.sinks.publish import (
    JobResult,
    Target,
    as_target,
    publish_staged,
    skip_empty,
)
from depotwise.sinks.quarantine import quarantine_rows
from depotwise.sinks.table import StoredTable
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, materialize, create_scratch_folder


def refresh_branch_dimension(
    tables: Tables,
    target: Target | Folder,
    work_dir: Folder,
    divisions: Collection[int] = REPORTED_DIVISIONS,
) -> JobResult:
    """Stage the dimension under ``work_dir``, validate it and overwrite ``target``.

    The target is left unchanged if the extract is empty or any row violates a constraint.
    """
    validated_df = materialize(
        build_validated_dimension(tables, divisions), "dimension"
    )
    dimension_df = validated_df.drop(VIOLATIONS_COL)
    target = as_target(target, dimension_df.schema)
    stage = CsvStage(work_dir / "extract")
    if stage.write(dimension_df, allow_empty=False) is None:
        return JobResult(dimension_df, skip_empty(target))
    return publish_staged(stage, validated_df, target, work_dir / "quarantine")


def quarantine_invalid_branches(
    tables: Tables, conformed_dir: Folder, quarantine_dir: Folder
) -> DataFrame:
    """Write the valid branches of all divisions, then quarantine and return the invalid ones."""
    validated_df = materialize(build_validated_dimension(tables), "dimension")
    valid_df = get_valid_rows(validated_df)
    StoredTable(conformed_dir, valid_df.schema).replace(valid_df)
    return quarantine_rows(get_invalid_rows(validated_df), quarantine_dir)


def dim_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Run the weekly refresh and return the branch dimension rows prepared for loading."""
    work_dir = create_scratch_folder(spark, "dim_branch")
    return refresh_branch_dimension(
        open_tables(spark, source), work_dir / "published", work_dir
    ).rows


def dim_branch_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct constraint violations for each branch, across all divisions."""
    work_dir = create_scratch_folder(spark, "dim_branch_violations")
    invalid_df = quarantine_invalid_branches(
        open_tables(spark, source), work_dir / "conformed", work_dir / "quarantine"
    )
    return (
        invalid_df.select("id_branch", inline(VIOLATIONS_COL))
        .drop("bad_value")
        .distinct()
    )
