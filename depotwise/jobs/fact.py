"""Hourly refresh of the defective-stock fact table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from depotwise.operators.quality import (
    get_valid_rows,
    get_invalid_rows,
    with_violations,
)
from depotwise.plans.defect_fact import (
    FACT_SCHEMA,
    FACT_CONSTRAINTS,
    ageing_extract,
    get_extract_lookup_keys,
    with_suppliers,
)
from depotwise.settings import CENTRAL_DEPOT, REPORT_TIME, FactScope
from depotwise.sinks.commits import update_commit_metadata, read_commit_metadata
from depotwise.sinks.csv_stage import CsvStage, StagedCsv
from depotwise.sinks.publish import (
    JobResult,
    LoadReport,
    Target,
    as_target,
    full_refresh,
    publish_staged,
    skip_empty,
)
from depotwise.sinks.quarantine import quarantine_rows
from depotwise.sources.supplier_calls import get_supplier_calls
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, materialize, create_scratch_folder

log = logging.getLogger(__name__)

# Takes the lookup keys and a working directory, and returns the supplier calls for those keys.
# Use ``LookupClient.ask`` for a live service.
SupplierLookupFn = Callable[[DataFrame, Folder], DataFrame]


def replay_recorded_responses(landed_df: DataFrame) -> SupplierLookupFn:
    """Return a lookup function that replays recorded calls instead of calling the service."""
    return lambda keys_df, work_dir: get_supplier_calls(landed_df)


def stage_ageing_extract(
    tables: Tables, scope: FactScope, run_time: datetime, stage: CsvStage
) -> StagedCsv | None:
    """Stage the ageing extract, replacing the previous one.

    If the extract is empty, log a warning and return ``None``.
    """
    staged = stage.write(ageing_extract(tables, scope, run_time), allow_empty=False)
    if staged is None:
        log.warning(
            "nothing staged at %s: no stock on hand for %s", stage.location.uri, scope
        )
    return staged


@dataclass(frozen=True)
class FactRefresh:
    """A single run of the fact job: extract, look up suppliers, validate and publish.

    ``work`` must be unique to this run. Each step checkpoints its output there, so restarting with
    the same folder resumes from the last completed step and keeps the original run time.
    """

    tables: Tables
    scope: FactScope
    suppliers: SupplierLookupFn
    target: Target | Folder
    work: Folder
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if self.scope.branch_id is None:
            raise ValueError("the hourly fact is of one branch; see refresh_chain_fact")

    def prepare(self) -> StagedCsv | None:
        """Run the steps before the load. Return the staged fact, or ``None`` if it is empty."""
        if staged := self._fact_stage.current():
            return staged
        extract = self._extract()
        if extract is None:
            return None
        extract_df = extract.read()
        calls_df = self.suppliers(
            get_extract_lookup_keys(extract_df), self.work / "lookup"
        )
        return self._fact_stage.write(with_suppliers(extract_df, calls_df))

    def run(self) -> JobResult:
        """Run or resume the job.

        The target is left unchanged if the extract is empty or any row violates a constraint.
        """
        target = as_target(self.target, FACT_SCHEMA)
        if saved_report := read_commit_metadata(self.work).get("report"):
            self._extract_stage.clear()
            return JobResult(target.read(), LoadReport(**saved_report))
        staged = self.prepare()
        if staged is None:
            return JobResult(_empty_fact_df(self.work.spark), skip_empty(target))
        validated_df = with_violations(staged.read(), FACT_CONSTRAINTS)
        result = publish_staged(
            self._fact_stage, validated_df, target, self.work / "quarantine"
        )
        if result.report.status == "published":
            update_commit_metadata(self.work, report=asdict(result.report))
            self._extract_stage.clear()
        return result

    @cached_property
    def _extract_stage(self) -> CsvStage:
        return CsvStage.of_run(self.work, "extract")

    @cached_property
    def _fact_stage(self) -> CsvStage:
        return CsvStage.of_run(self.work, "fact")

    def _extract(self) -> StagedCsv | None:
        staged = self._extract_stage.current()
        if staged is None and not read_commit_metadata(self.work).get("was_empty"):
            stage = self._extract_stage
            staged = stage_ageing_extract(self.tables, self.scope, self.run_time, stage)
            if staged is None:
                update_commit_metadata(self.work, was_empty=True)
        return staged


def refresh_chain_fact(
    tables: Tables,
    supplier_lookup: SupplierLookupFn,
    target: Target | Folder,
    work_dir: Folder,
    run_time: datetime,
) -> JobResult:
    """Overwrite ``target`` with the fact rows for all branches, computed in a single pass.

    A chain-wide extract always contains some constraint violations, so invalid rows are
    quarantined under ``work_dir`` instead of blocking the load.
    """
    extract_df = materialize(
        ageing_extract(tables, FactScope(branch_id=None), run_time), "extract"
    )
    fact_df = with_suppliers(
        extract_df,
        supplier_lookup(get_extract_lookup_keys(extract_df), work_dir / "lookup"),
    )
    validated_df = materialize(with_violations(fact_df, FACT_CONSTRAINTS), "fact")
    quarantine_rows(get_invalid_rows(validated_df), work_dir / "quarantine")
    valid_df = get_valid_rows(validated_df)
    return JobResult(
        valid_df, full_refresh(as_target(target, valid_df.schema), valid_df)
    )


def stock_status_ageing(
    spark: SparkSession,
    source: Source,
    scope: FactScope = CENTRAL_DEPOT,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Stage and return a branch's defective stock with its latest documents and days in status."""
    stage = CsvStage(create_scratch_folder(spark, "stock_status_ageing"))
    staged = stage_ageing_extract(open_tables(spark, source), scope, run_time, stage)
    return staged.read() if staged else _empty_fact_df(spark).drop("supplier_uuid")


def fact_supplier_definition(
    spark: SparkSession,
    source: Source,
    scope: FactScope = CENTRAL_DEPOT,
    run_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Run the hourly refresh on recorded supplier calls; return the rows prepared for loading."""
    tables = open_tables(spark, source)
    work_dir = create_scratch_folder(spark, "fact_supplier_definition")
    supplier_lookup = replay_recorded_responses(tables["landed_object"])
    return (
        FactRefresh(
            tables, scope, supplier_lookup, work_dir / "published", work_dir, run_time
        )
        .run()
        .rows
    )


def fact_all_branches(
    spark: SparkSession, source: Source, run_time: datetime = REPORT_TIME
) -> DataFrame:
    """Return the valid fact rows for all branches, with suppliers from recorded calls."""
    tables = open_tables(spark, source)
    work_dir = create_scratch_folder(spark, "fact_all_branches")
    supplier_lookup = replay_recorded_responses(tables["landed_object"])
    return refresh_chain_fact(
        tables, supplier_lookup, work_dir / "published", work_dir, run_time
    ).rows


def _empty_fact_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FACT_SCHEMA)
