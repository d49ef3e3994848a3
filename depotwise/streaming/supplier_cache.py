"""Maintain a cache of each unit's latest known supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from depotwise.functions.messages import is_success
from depotwise.plans.suppliers import latest_supplier
from depotwise.sinks.keyed import KeyedTable
from depotwise.sources.supplier_calls import (
    get_complete_supplier_records,
    get_supplier_calls,
    with_outcome,
)
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, create_scratch_folder
from depotwise.streaming.job import StreamJob
from depotwise.streaming.replay import replay

_SUPPLIERS_SCHEMA = (
    "product_id string, serial string, supplier_id string, "
    "answered_at timestamp_ntz, first_seen timestamp_ntz"
)
_DEAD_LETTER_SCHEMA = "object_id bigint, landed_at timestamp_ntz, body string"


class SupplierCacheJob(StreamJob):
    """Upserts responses by event time, so late or duplicate ones never overwrite newer data.

    Bodies that cannot be parsed as an array of records go to the :attr:`unreadable` dead-letter
    table.
    """

    inputs = ("landed_object",)

    def __init__(self, home: Folder) -> None:
        super().__init__(home)
        self._suppliers = KeyedTable(
            home / "suppliers", _SUPPLIERS_SCHEMA, ["serial"], _get_latest_responses
        )
        self.unreadable = KeyedTable(
            home / "unreadable", _DEAD_LETTER_SCHEMA, ["object_id"], DataFrame.distinct
        )

    def changes(self, streams: Tables) -> DataFrame:
        return get_supplier_calls(streams["landed_object"]).filter(
            is_success(col("status"))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        malformed_responses = with_outcome(batch).filter(col("outcome") == "bad_body")
        self.unreadable.merge(
            malformed_responses.select("object_id", "landed_at", "body")
        )
        self._suppliers.merge(
            get_complete_supplier_records(batch, "landed_at").select(
                "product_id",
                lower("sn").alias("serial"),
                "supplier_id",
                col("landed_at").alias("answered_at"),
                col("landed_at").alias("first_seen"),
            )
        )

    def result(self) -> DataFrame:
        return self._suppliers.read()


def stream_supplier_cache(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the recorded responses and return each unit's latest known supplier."""
    return replay(
        SupplierCacheJob(create_scratch_folder(spark, "supplier_cache")),
        open_tables(spark, source),
    )


def _get_latest_responses(answers: DataFrame) -> DataFrame:
    return answers.groupBy("product_id", "serial").agg(
        latest_supplier("answered_at").alias("supplier_id"),
        F.max("answered_at").alias("answered_at"),
        F.min("first_seen").alias("first_seen"),
    )
