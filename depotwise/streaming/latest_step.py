"""Track each item's latest assessment and approval from separate header and line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from depotwise.operators.joins import lookup_join
from depotwise.plans.items import is_posted_with_timestamp
from depotwise.settings import OPERATIONS, Operations
from depotwise.sinks.keyed import KeyedTable, keep_latest_by_key
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, create_scratch_folder, scratch_table
from depotwise.streaming.job import StreamJob
from depotwise.streaming.replay import replay

_HEADERS_SCHEMA = (
    "doc_id string, number string, op string, ts timestamp_ntz, is_step boolean"
)
_LINES_SCHEMA = "doc_id string, item_key string, sn string"
_STEPS_SCHEMA = "item_key string, op string, doc_id string, number string, ts timestamp_ntz, sn string"


class LatestStepJob(StreamJob):
    """Joins lines to headers, in either arrival order, and keeps each item's latest steps.

    A stream-stream join would keep every line in state indefinitely and send all lines of a large
    document to one task. Instead, a line is buffered only until its header arrives, and each
    micro-batch runs a batch join whose skewed partitions Spark can split. All writes are
    idempotent.
    """

    inputs = ("defect_doc", "defect_line")

    def __init__(self, home: Folder, operations: Operations = OPERATIONS) -> None:
        super().__init__(home)
        self._ops = operations.steps
        self._headers = KeyedTable(
            home / "headers", _HEADERS_SCHEMA, ["doc_id"], DataFrame.distinct
        )
        self._steps = KeyedTable(
            home / "steps", _STEPS_SCHEMA, ["item_key"], _get_latest_steps
        )
        self.waiting_lines = KeyedTable(
            home / "waiting_lines", _LINES_SCHEMA, ["doc_id"], DataFrame.distinct
        )

    def changes(self, streams: Tables) -> DataFrame:
        is_step = (is_posted_with_timestamp() & col("op").isin(*self._ops)).eqNullSafe(
            True
        )
        headers = streams["defect_doc"].select(
            "doc_id", "number", "op", "ts", is_step.alias("is_step")
        )
        lines = streams["defect_line"].select("doc_id", "item_key", "sn")
        return headers.unionByName(
            lines.dropna(subset=["item_key"]), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        has_header = col("is_step").isNotNull()
        headers = batch.filter(has_header).drop("item_key", "sn")
        self._headers.merge(headers)
        affected_buckets = self.waiting_lines.buckets_of(headers)
        buffered_lines = self.waiting_lines.stored.read_parts(affected_buckets)
        lines = buffered_lines.unionByName(
            batch.filter(~has_header).select(*buffered_lines.columns)
        )
        with scratch_table(lines, "lines") as materialized_lines:
            joined = lookup_join(
                materialized_lines,
                self._headers.read_for(materialized_lines),
                "doc_id",
                "left",
            )
            with scratch_table(joined, "matched") as enriched_lines:
                self._steps.merge(enriched_lines.filter("is_step").drop("is_step"))
                unmatched_lines = enriched_lines.filter(~has_header).select(
                    *buffered_lines.columns
                )
                self.waiting_lines.merge(unmatched_lines, replacing=affected_buckets)

    def result(self) -> DataFrame:
        return self._steps.read()


def stream_latest_step(spark: SparkSession, source: Source) -> DataFrame:
    """Replay headers and lines and return each item's latest posted document per step."""
    return replay(
        LatestStepJob(create_scratch_folder(spark, "latest_step")),
        open_tables(spark, source),
    )


def _get_latest_steps(lines: DataFrame) -> DataFrame:
    return keep_latest_by_key(
        ["item_key", "op"], ["ts", "doc_id", "number"], then_least="sn"
    )(lines)
