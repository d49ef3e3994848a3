"""Exactly-once ingestion of CSV files from a landing folder."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from depotwise.functions.dates import timestamp_ntz_literal
from depotwise.operators.joins import anti_join
from depotwise.session import session_settings
from depotwise.sinks.table import StoredTable
from depotwise.sources.landed_csv import (
    Layout,
    get_feed_files,
    get_feed_layout,
    load_decision,
)
from depotwise.sources.landing import LandingFolder
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, create_scratch_folder, scratch_table
from depotwise.streaming.job import StreamJob, append_idempotently

log = logging.getLogger(__name__)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LEDGER_SCHEMA = "object_id string, record_count bigint, bad_records bigint, decision string, batch_id bigint"


class FileIngestJob(StreamJob):
    """Appends the records of each valid file to a table.

    The stream contains only file names, so files can be of any size. The :attr:`ledger` records
    each file's batch ID and load decision. It is also used to skip redelivered files, so a
    corrected file needs a new name.
    """

    inputs = ("files",)

    def __init__(self, home: Folder, landing: LandingFolder, layout: Layout) -> None:
        super().__init__(home)
        self._landing, self._layout = landing, layout
        self._records = StoredTable(home / "records", layout.traced_schema("string"))
        self.ledger = StoredTable(home / "ledger", _LEDGER_SCHEMA)

    def changes(self, streams: Tables) -> DataFrame:
        return streams["files"]

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_table(
            anti_join(batch, self.ledger.read(), "object_id"), "unseen"
        ) as new_files:
            validated = self._landing.check(self._layout, new_files)
            append_idempotently(self._records, validated.sound_records(), batch_id)

            counts = validated.stored.groupBy("object_id").agg(
                count("*").alias("record_count"), count("fault").alias("bad_records")
            )
            file_stats = new_files.join(counts, "object_id", "left").fillna(0)
            ledger_cols = {"decision": load_decision(), "batch_id": lit(batch_id)}
            append_idempotently(
                self.ledger, file_stats.withColumns(ledger_cols), batch_id
            )

    def result(self) -> DataFrame:
        return self._records.read()

    def drain(self) -> None:
        """Ingest all pending files.

        If this run created the landing folder, processed files are deleted unless rejected.
        """
        spark, landing = self.home.spark, self._landing
        # Cap listing parallelism; by default Spark would launch one listing task per file.
        with session_settings(
            spark,
            {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)},
        ):
            self.catch_up({"files": landing.arrivals()})
        processed_files = self.ledger.read()
        is_rejected = col("decision") == "refuse"
        landing.remove(processed_files.filter(~is_rejected))
        if rejected_count := processed_files.filter(is_rejected).count():
            log.warning(
                "%d files have been refused so far; see %s",
                rejected_count,
                self.ledger.name,
            )


def ingest_staged_once(
    spark: SparkSession, source: Source, restart_at: date = date(2023, 2, 27)
) -> DataFrame:
    """Return the stock records ingested over three runs: early files, late files, no new files."""
    work_dir = create_scratch_folder(spark, "ingest_staged_once")
    landing = LandingFolder(work_dir / "landing")
    files = get_feed_files(open_tables(spark, source)["landed_object"], "stock")
    is_early = col("landed_at") < timestamp_ntz_literal(restart_at)
    job = FileIngestJob(work_dir / "stock", landing, get_feed_layout("stock"))
    for delivery in (files.filter(is_early), files.filter(~is_early)):
        landing.put(delivery)
        job.drain()
    job.drain()
    return job.result().withColumn("object_id", col("object_id").cast("bigint"))
