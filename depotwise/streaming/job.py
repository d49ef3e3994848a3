"""Base class and helpers for streaming jobs: checkpointing and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from depotwise.sinks.keyed import KeyedTable
from depotwise.sinks.table import StoredTable
from depotwise.sources.landing import FILES_OF_ANY_AGE
from depotwise.sources.tables import SCHEMAS, Tables
from depotwise.storage import Folder


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under ``home``."""

    # The names of the input streams.
    inputs: tuple[str, ...]
    # Whether :meth:`changes` is a stateful aggregation, so each batch holds the updated groups.
    keeps_state = False

    def __init__(self, home: Folder) -> None:
        self.home = home

    @abstractmethod
    def changes(self, streams: Tables) -> DataFrame:
        """Build the streaming DataFrame from the input streams."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`changes`. The same batch is retried after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for the batches processed so far."""

    def start(self, streams: Tables, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return (
            self.changes(streams)
            .writeStream.outputMode("update" if self.keeps_state else "append")
            .foreachBatch(self.apply)
            .option("checkpointLocation", (self.home / "progress").uri)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, streams: Tables) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(streams, availableNow=True).awaitTermination()


def read_table_stream(
    folder: Folder, table: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream a source table's Parquet files from ``folder`` and its subfolders."""
    reader = folder.spark.readStream.schema(SCHEMAS[table])
    reader = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=bytes_per_batch
    )
    return reader.options(**FILES_OF_ANY_AGE).parquet(folder.uri)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires ``keeps_state``.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. In a stream, ``current_timestamp`` is the checkpointed batch timestamp,
    so a row is new if and only if all its occurrences have the same timestamp.
    """
    grouped = stream.withColumn("_arrived", current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("_arrived") == F.max("_arrived")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def is_batch_committed(table: StoredTable | KeyedTable, batch_id: int) -> bool:
    return table.notes.get("batch_id", -1) >= batch_id


def merge_idempotently(table: KeyedTable, changes: DataFrame, batch_id: int) -> None:
    """Merge a batch's changes into the table unless the batch is already committed."""
    if is_batch_committed(table, batch_id):
        # Force evaluation, since the state store only advances when the batch is computed.
        changes.write.format("noop").mode("append").save()
    else:
        table.merge(changes, batch_id=batch_id)


def append_idempotently(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Append a batch from a stateless stream unless the batch is already committed."""
    if not is_batch_committed(table, batch_id):
        table.append(df, batch_id=batch_id)
