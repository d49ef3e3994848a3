"""Transfer data between tasks, systems and tables via staged CSV."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from depotwise.operators.joins import lookup_join
from depotwise.periods import Period, to_filter_condition
from depotwise.plans.items import get_current_stock
from depotwise.sinks.commits import update_commit_metadata, read_commit_metadata
from depotwise.sinks.csv_stage import CsvStage, StagedCsv
from depotwise.sinks.publish import Target
from depotwise.sinks.table import StoredTable
from depotwise.sources.sql_file import run_sql
from depotwise.sources.tables import SCHEMAS, Source, open_tables
from depotwise.storage import Folder, create_scratch_folder

# Lines of posted defect documents, in the format that downstream systems consume.
POSTED_LINES_QUERY = """
SELECT doc_id, number, op, ts, item_key, sn
FROM {defect_line} JOIN {defect_doc} USING (doc_id)
WHERE posted = 1
"""

# Non-overlapping document timestamp ranges that together cover every row.
DOCUMENT_PERIODS = {
    "before_2022": Period("ts", end=datetime(2022, 1, 1)),
    "2022": Period.year("ts", 2022),
    "other": Period("ts", start=datetime(2023, 1, 1), or_null=True),
}


def export_query(
    query: str, source: Source, export_dir: Folder, name: str
) -> StagedCsv:
    """Run a Spark SQL query on the source tables and export the result as CSV under ``name``.

    The executors write the files. A previous export is replaced only once the write completes.
    """
    return CsvStage(export_dir / name).write(run_sql(export_dir.spark, query, source))


@dataclass(frozen=True)
class TransferJob:
    """A resumable run that copies ``source`` to ``target`` one period at a time.

    ``periods`` maps names to periods, or to SQL predicates valid on both source and target.
    ``work`` must be unique to this run: restarting with the same folder skips loaded periods and
    reuses staged ones without exporting them again. Each load overwrites its period, so reruns
    never duplicate rows.
    """

    source: DataFrame
    target: Target
    periods: Mapping[str, Period | str]
    work: Folder

    def run(self) -> dict[str, int]:
        """Transfer the pending periods and return the loaded row count for each period."""
        for period in self.periods:
            if period in self.loaded():
                CsvStage.of_run(self.work, period).clear()
            else:
                self.load(period)
        return self.loaded()

    def loaded(self) -> dict[str, int]:
        return read_commit_metadata(self.work).get("loaded", {})

    def stage(self, period: str) -> StagedCsv:
        stage = CsvStage.of_run(self.work, period)
        return stage.current() or stage.write(
            self.source.filter(to_filter_condition(self.periods[period]))
        )

    def load(self, period: str) -> None:
        staged = self.stage(period)
        self.target.create_if_absent()
        row_count = self.target.replace_where(self.periods[period], staged.read())
        update_commit_metadata(self.work, loaded={**self.loaded(), period: row_count})
        CsvStage.of_run(self.work, period).clear()


def csv_stage_round_trip(spark: SparkSession, source: Source) -> DataFrame:
    """Stage current stock with product names as CSV and read it back as a downstream task would."""
    tables = open_tables(spark, source)
    stock_df = lookup_join(
        get_current_stock(tables), tables["product"].distinct(), "product_id", "left"
    )
    stage = CsvStage(create_scratch_folder(spark, "csv_stage_round_trip"))
    return stage.write(
        stock_df.select("item_key", "product_id", "name", "code", "amount", "qty")
    ).read()


def table_transfer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the document headers after an interrupted, resumed and partially rerun transfer."""
    documents_df = open_tables(spark, source)["defect_doc"]
    work_dir = create_scratch_folder(spark, "table_transfer")
    target = StoredTable(
        work_dir / "defect_doc", SCHEMAS["defect_doc"], monthly_by="ts"
    )

    interrupted_job = TransferJob(
        documents_df, target, DOCUMENT_PERIODS, work_dir / "full"
    )
    interrupted_job.load("before_2022")
    interrupted_job.stage("2022")
    TransferJob(documents_df, target, DOCUMENT_PERIODS, work_dir / "full").run()
    TransferJob(
        documents_df, target, {"2022": DOCUMENT_PERIODS["2022"]}, work_dir / "repeat"
    ).run()
    return target.read()
