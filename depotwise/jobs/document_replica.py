"""Upsert landed change records into a replica of the defect document headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from depotwise.jobs.loads import accepted_records
from depotwise.sinks.keyed import KeyedTable, keep_latest_by_key
from depotwise.sinks.quarantine import quarantine_rows
from depotwise.sources.landed_csv import get_feed_files, get_feed_layout
from depotwise.sources.tables import Source, open_tables
from depotwise.storage import Folder, materialize, create_scratch_folder

_HEADER_COLUMNS = ("doc_id", "number", "op", "ts", "posted")
_ARRIVAL_ORDER_COLUMNS = ("landed_at", "object_id", "record_no")
_SCHEMA = (
    "doc_id string, number string, op string, ts timestamp_ntz, posted int, "
    "landed_at timestamp_ntz, object_id bigint, record_no int"
)


class DocumentReplica:
    """Replica table with one row per document and the lineage of its latest change.

    A change only overwrites an older one, so merges are idempotent and order-independent.
    """

    def __init__(self, location: Folder) -> None:
        self._table = KeyedTable(
            location,
            _SCHEMA,
            ["doc_id"],
            keep_latest_by_key(["doc_id"], _ARRIVAL_ORDER_COLUMNS),
        )

    def read(self) -> DataFrame:
        """Return the headers with the ``object_id`` of their latest change, or null if none."""
        return self._table.read().select(*_HEADER_COLUMNS, "object_id")

    def seed(self, headers_df: DataFrame) -> None:
        """Load a full snapshot of the headers, which is treated as older than any change."""
        self._table.merge(headers_df.select(*_HEADER_COLUMNS).to(self._table.schema))

    def merge_files(self, files_df: DataFrame, quarantine_dir: Folder) -> None:
        """Upsert landed files, quarantining invalid files and records with a null ``doc_id``."""
        records_df = accepted_records(
            files_df, get_feed_layout("defect_doc"), quarantine_dir / "refused_files"
        )
        changes_df = materialize(
            records_df.select(*_HEADER_COLUMNS, *_ARRIVAL_ORDER_COLUMNS), "changes"
        )
        quarantine_rows(
            changes_df.filter(col("doc_id").isNull()), quarantine_dir / "without_id"
        )
        self._table.merge(changes_df.filter(col("doc_id").isNotNull()))


def defect_doc_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the landed changes and return the latest header for each document."""
    tables = open_tables(spark, source)
    work_dir = create_scratch_folder(spark, "defect_doc_upsert")
    replica = DocumentReplica(work_dir / "replica")
    replica.seed(tables["defect_doc"])
    replica.merge_files(
        get_feed_files(tables["landed_object"], "defect_doc"), work_dir / "quarantine"
    )
    return replica.read()
