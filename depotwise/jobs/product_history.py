"""Type 2 slowly changing dimension (SCD2) of product names and codes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from depotwise.functions.dates import timestamp_ntz_literal
from depotwise.jobs.loads import accepted_records
from depotwise.operators.running import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)
from depotwise.sinks.keyed import KeyedTable, keep_latest_by_key
from depotwise.sources.landed_csv import get_feed_files, get_feed_layout
from depotwise.sources.tables import Source, open_tables
from depotwise.storage import Folder, materialize, create_scratch_folder

_OBSERVATION_SCHEMA = (
    "product_id string, landed_at timestamp_ntz, object_id bigint, record_no int, "
    "name string, code string"
)
_VERSION_SCHEMA = (
    "product_id string, version int, name string, code string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, revision int, stands boolean"
)


def build_scd2_versions(observations_df: DataFrame) -> DataFrame:
    """Collapse consecutive observations with the same name and code into SCD2 versions.

    Expects one observation per ``product_id`` and ``landed_at``.
    """
    partition_by = ["product_id"]
    order_by = ["landed_at"]
    attributes = struct("name", "code")
    previous = max_before(struct("landed_at", attributes.alias("values")))
    changes_df = (
        with_running_aggregates(
            observations_df, partition_by, order_by, previous=previous
        )
        .filter(~col("previous.values").eqNullSafe(attributes))
        .select("product_id", "landed_at", "name", "code")
    )
    numbered_df = with_running_aggregates(
        changes_df,
        partition_by,
        order_by,
        earlier=count_before(),
        valid_to=min_after(col("landed_at")),
    )
    return numbered_df.select(
        "product_id",
        (col("earlier") + 1).cast("int").alias("version"),
        "name",
        "code",
        col("landed_at").alias("valid_from"),
        "valid_to",
    )


class ProductHistory:
    """SCD2 product history, maintained incrementally from landed catalog files.

    Unchanged observations are stored too, because a late-arriving file can split an existing
    version. This makes merges idempotent and order-independent.
    """

    def __init__(self, location: Folder) -> None:
        key_columns = ["product_id"]
        keep_latest_record = keep_latest_by_key(
            ["product_id", "landed_at"], ["object_id", "record_no"]
        )
        self._sightings = KeyedTable(
            location / "sightings", _OBSERVATION_SCHEMA, key_columns, keep_latest_record
        )
        keep_latest_revision = keep_latest_by_key(
            ["product_id", "version"], ["revision", "stands"]
        )
        self._versions = KeyedTable(
            location / "versions", _VERSION_SCHEMA, key_columns, keep_latest_revision
        )

    def read(self) -> DataFrame:
        return self._versions.read().filter("stands").drop("revision", "stands")

    def merge_files(self, files_df: DataFrame, quarantine_dir: Folder) -> None:
        """Merge landed files, recomputing versions only for the products they contain."""
        records_df = accepted_records(
            files_df, get_feed_layout("product"), quarantine_dir
        )
        incoming_df = materialize(
            records_df.dropna(subset=["product_id"]).to(self._sightings.schema),
            "sightings",
        )
        self._sightings.merge(incoming_df)

        # A late-arriving record can also remove a version, so tombstone the affected products'
        # existing versions first.
        existing_df = self._versions.read_for(incoming_df).drop("revision")
        recomputed_df = build_scd2_versions(self._sightings.read_for(incoming_df))
        changes_df = existing_df.withColumn("stands", lit(False)).unionByName(
            recomputed_df.withColumn("stands", lit(True))
        )
        revision = self._versions.notes.get("revision", 0) + 1
        self._versions.merge(
            changes_df.withColumn("revision", lit(revision)), revision=revision
        )


def product_history(
    spark: SparkSession, source: Source, initial_load_cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Return each product's versions after an initial load and a merge of later catalog files."""
    work_dir = create_scratch_folder(spark, "product_history")
    files_df = get_feed_files(open_tables(spark, source)["landed_object"], "product")
    in_initial_load = col("landed_at") < timestamp_ntz_literal(initial_load_cutoff)
    history = ProductHistory(work_dir / "history")
    history.merge_files(files_df.filter(in_initial_load), work_dir / "quarantine_early")
    history.merge_files(files_df.filter(~in_initial_load), work_dir / "quarantine_late")
    return history.read()
