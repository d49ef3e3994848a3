"""Sessionize supplier service calls into bursts, counting failures and rate limit violations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lag, lit, when

from depotwise.functions.dates import seconds_between, timestamp_ntz_literal
from depotwise.functions.messages import is_success
from depotwise.settings import LOOKUP_INTERVAL_SECONDS
from depotwise.sinks.keyed import KeyedTable
from depotwise.sources.supplier_calls import get_supplier_calls
from depotwise.sources.tables import Source, Tables, open_tables
from depotwise.storage import Folder, create_scratch_folder
from depotwise.streaming.job import StreamJob, deduplicate_stream, merge_idempotently
from depotwise.streaming.replay import replay

# An inactivity gap longer than this ends a burst.
BURST_GAP_SECONDS = 60

_TOO_MANY_REQUESTS = 429
_SCHEMA = (
    "cell bigint, first_call timestamp_ntz, last_call timestamp_ntz, "
    "calls bigint, http_errors bigint, throttled bigint"
)


class LookupHealthJob(StreamJob):
    """Deduplicates calls and counts them in time buckets (``cell``) of one rate limit interval.

    Every call in a bucket after the first violates the rate limit, and the bucket's first and last
    timestamps give the gaps to adjacent buckets. Bursts can therefore be derived from the buckets
    alone, whose number per day is bounded regardless of call volume. A late call that bridges two
    bursts merges them with no special handling.
    """

    inputs = ("landed_object",)
    keeps_state = True

    def __init__(self, home: Folder) -> None:
        super().__init__(home)
        self._cells = KeyedTable(
            home / "cells",
            _SCHEMA,
            ["cell"],
            lambda spans: spans.groupBy("cell").agg(*_span_aggregates()),
        )

    def changes(self, streams: Tables) -> DataFrame:
        calls = get_supplier_calls(streams["landed_object"]).select(
            "object_id", "landed_at", "status"
        )
        call_time = col("landed_at")
        status = col("status")
        epoch_seconds = seconds_between(
            timestamp_ntz_literal(date(1970, 1, 1)), call_time
        )
        return deduplicate_stream(calls).select(
            floor(epoch_seconds / LOOKUP_INTERVAL_SECONDS).cast("bigint").alias("cell"),
            call_time.alias("first_call"),
            call_time.alias("last_call"),
            lit(1).alias("calls"),
            (~is_success(status)).cast("int").alias("http_errors"),
            status.eqNullSafe(_TOO_MANY_REQUESTS).cast("int").alias("throttled"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        merge_idempotently(self._cells, batch, batch_id)

    def result(self) -> DataFrame:
        day = col("first_call").cast("date")
        max_gap = expr(f"INTERVAL {BURST_GAP_SECONDS} SECONDS")
        time_buckets = self._cells.read().withColumn("too_soon", col("calls") - 1)
        # Only a day's first and last bursts can cross midnight, so the second pass puts just those
        # (at most two per day) into a shared partition to merge them.
        is_within_day = (col("first_call") - max_gap).cast("date") == (
            col("last_call") + max_gap
        ).cast("date")
        return _sessionize_spans(
            _sessionize_spans(time_buckets, day), when(is_within_day, day)
        )


def stream_lookup_health(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the recorded supplier calls and return one row per burst."""
    return replay(
        LookupHealthJob(create_scratch_folder(spark, "lookup_health")),
        open_tables(spark, source),
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
        *(F.sum(name).alias(name) for name in ("calls", "http_errors", "throttled")),
    ]


def _sessionize_spans(spans: DataFrame, partition_key: Column) -> DataFrame:
    """Merge time spans at most ``BURST_GAP_SECONDS`` apart within each ``partition_key``."""
    window = Window.partitionBy("part").orderBy("first_call")
    gap = col("gap")
    violation_count = F.sum("too_soon") + count_if(gap < LOOKUP_INTERVAL_SECONDS)
    return (
        spans.withColumn("part", partition_key)
        .withColumn(
            "gap", seconds_between(lag("last_call").over(window), col("first_call"))
        )
        .withColumn("burst", count_if(gap > BURST_GAP_SECONDS).over(window))
        .groupBy("part", "burst")
        .agg(*_span_aggregates(), violation_count.alias("too_soon"))
        .drop("part", "burst")
    )
