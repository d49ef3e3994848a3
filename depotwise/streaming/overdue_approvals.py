"""Track items that were not approved by their deadline."""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from depotwise.functions.dates import local_time_literal
from depotwise.plans.items import (
    first_approvals,
    is_posted_with_timestamp,
    get_posted_lines,
)
from depotwise.settings import OPERATIONS, OVERDUE_DAYS, REPORT_TIME, Operations
from depotwise.sinks.keyed import KeyedTable, keep_latest_by_key
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, create_scratch_folder, scratch_table
from depotwise.streaming.job import StreamJob
from depotwise.streaming.replay import replay

_STEPS_SCHEMA = "doc_id string, op string, ts timestamp_ntz, posted int"
_EVENTS_SCHEMA = "item_key string, op string, ts timestamp_ntz"
_ENTRIES_SCHEMA = (
    "item_key string, assessed timestamp_ntz, deadline timestamp_ntz, approved timestamp_ntz, "
    "withdrawn boolean, batch_id bigint"
)


class OverdueApprovalsJob(StreamJob):
    """Upserts one entry per assessed item, flagged ``withdrawn`` if approved by its deadline.

    A late-arriving line can move an assessment earlier and change which approval applies. The job
    therefore stores the timestamps of all steps and recomputes the items affected by each batch.
    The result contains the non-withdrawn entries whose deadline is before ``as_of``.
    """

    inputs = ("defect_line",)

    def __init__(
        self,
        home: Folder,
        headers: DataFrame,
        as_of: datetime,
        operations: Operations = OPERATIONS,
    ) -> None:
        super().__init__(home)
        self._headers = headers
        self._as_of = as_of
        self._operations = operations
        key_cols = ["item_key"]
        self._steps = KeyedTable(
            home / "steps", _STEPS_SCHEMA, ["doc_id"], DataFrame.distinct
        )
        self._events = KeyedTable(
            home / "events", _EVENTS_SCHEMA, key_cols, DataFrame.distinct
        )
        self._entries = KeyedTable(
            home / "entries",
            _ENTRIES_SCHEMA,
            key_cols,
            keep_latest_by_key(key_cols, ["batch_id"]),
        )

    def start(self, streams: Tables, **trigger: Any) -> StreamingQuery:
        """Incrementally load the headers added since the last start, then start the job.

        Headers are stored by ``doc_id`` to avoid a full scan in every batch.
        """
        steps = self._headers.filter(
            is_posted_with_timestamp() & col("op").isin(*self._operations.steps)
        )
        if high_water_mark := self._steps.notes.get("read_until"):
            is_already_loaded = col("loaded_at") < lit(high_water_mark).cast(
                "timestamp_ntz"
            )
            steps = steps.filter(~is_already_loaded.eqNullSafe(True))
        max_loaded_at = steps.agg(F.max("loaded_at").cast("string")).first()[0]
        self._steps.merge(
            steps.select(self._steps.schema.names),
            read_until=max_loaded_at or high_water_mark,
        )
        return super().start(streams, **trigger)

    def changes(self, streams: Tables) -> DataFrame:
        return streams["defect_line"].select("doc_id", "item_key")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        tables = {"defect_doc": self._steps.read_for(batch), "defect_line": batch}
        lines = get_posted_lines(tables, *self._operations.steps)
        deadline = col("assessed") + make_dt_interval(lit(OVERDUE_DAYS))
        status_cols = {
            "deadline": deadline,
            "withdrawn": coalesce(col("approved") <= deadline, lit(False)),
            "batch_id": lit(batch_id),
        }
        with scratch_table(
            lines.select("item_key", "op", "ts"), "events"
        ) as new_events:
            self._events.merge(new_events)
            items = first_approvals(self._events.read_for(new_events), self._operations)
            self._entries.merge(items.withColumns(status_cols))

    def result(self) -> DataFrame:
        is_overdue = ~col("withdrawn") & (
            col("deadline") < local_time_literal(self._as_of)
        )
        return self._entries.read().filter(is_overdue).drop("withdrawn", "batch_id")


def stream_overdue_approvals(
    spark: SparkSession, source: Source, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Replay defect lines and return the items not approved within 30 days of assessment."""
    tables = open_tables(spark, source)
    home = create_scratch_folder(spark, "overdue_approvals")
    return replay(OverdueApprovalsJob(home, tables["defect_doc"], as_of), tables)
