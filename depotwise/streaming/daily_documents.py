"""Streaming counts of defect documents per day and operation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from depotwise.functions.dates import seconds_between
from depotwise.sinks.keyed import KeyedTable
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, create_scratch_folder
from depotwise.streaming.job import StreamJob, deduplicate_stream, merge_idempotently
from depotwise.streaming.replay import replay

# A document is late if its load time exceeds its event time by more than this.
LATENESS_THRESHOLD = timedelta(hours=24)

_COUNT_COLUMNS = ("doc_count", "posted_docs", "late_docs")
_SCHEMA = "day date, op string, doc_count bigint, posted_docs bigint, late_docs bigint"


class DailyDocumentsJob(StreamJob):
    """Deduplicates documents and adds each one to the stored counts for its event date."""

    inputs = ("defect_doc",)
    keeps_state = True

    def __init__(self, home: Folder) -> None:
        super().__init__(home)
        self._counts = KeyedTable(home / "counts", _SCHEMA, ["day"], _sum_daily_counts)

    def changes(self, streams: Tables) -> DataFrame:
        delay = seconds_between(col("ts"), col("loaded_at"))
        documents = streams["defect_doc"].select(
            "doc_id",
            col("ts").cast("date").alias("day"),
            "op",
            when(col("posted") == 1, 1).otherwise(0).alias("posted_docs"),
            when(delay > LATENESS_THRESHOLD.total_seconds(), 1)
            .otherwise(0)
            .alias("late_docs"),
        )
        return (
            deduplicate_stream(documents).withColumn("doc_count", lit(1)).drop("doc_id")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        merge_idempotently(self._counts, batch, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


def stream_daily_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Replay document headers and return total, posted and late counts per day and operation."""
    job = DailyDocumentsJob(create_scratch_folder(spark, "daily_documents"))
    return replay(job, open_tables(spark, source))


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "op").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
