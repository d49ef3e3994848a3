"""Batched, rate-limited and resumable lookups."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from depotwise.functions.messages import encode_request
from depotwise.lookup.pacing import Clock, RateLimit
from depotwise.lookup.service import Service
from depotwise.operators.batching import assign_batch_ids
from depotwise.operators.joins import union_all
from depotwise.settings import LOOKUP_BATCH_SIZE
from depotwise.sinks.table import StoredTable
from depotwise.sources.supplier_calls import (
    get_failed_calls,
    parse_requested_keys,
    parse_supplier_records,
    with_unresolved_keys,
)
from depotwise.storage import Folder

log = logging.getLogger(__name__)

_REQUEST_SCHEMA = "batch_id bigint, batch_size int, request string"
_CALL_SCHEMA = pa.schema(
    {
        "batch_id": pa.int64(),
        "request": pa.string(),
        "sent_at": pa.float64(),
        "status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class StoredRequests:
    """Persisted request bodies with their key and batch counts."""

    bodies: DataFrame
    keys: int
    batches: int
    id_limit: int


def build_request_bodies(
    keys_df: DataFrame, batch_size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Build one JSON ``request`` per batch of distinct non-null (``product_id``, ``serial``) keys."""
    key = struct("product_id", "serial")
    return (
        assign_batch_ids(keys_df.select("product_id", "serial").dropna(), batch_size)
        .groupBy("batch_id")
        .agg(sort_array(collect_list(key)).alias("keys"))
        .select(
            "batch_id",
            size("keys").alias("batch_size"),
            encode_request(col("keys")).alias("request"),
        )
    )


def store_requests(
    keys_df: DataFrame, location: Folder, batch_size: int = LOOKUP_BATCH_SIZE
) -> StoredRequests:
    """Write the request bodies unless a previous run already did, and return them with counts."""
    table = StoredTable(location, _REQUEST_SCHEMA)
    if not table.exists():
        table.replace(build_request_bodies(keys_df, batch_size))
    bodies_df = table.read()
    agg_exprs = (F.sum("batch_size"), count("*"), F.max("batch_id") + 1)
    requests = StoredRequests(
        bodies_df, *bodies_df.agg(*map(zeroifnull, agg_exprs)).first()
    )
    log.info(
        "%s holds %d keys in %d batches", location.uri, requests.keys, requests.batches
    )
    return requests


@dataclass(frozen=True)
class LookupClient:
    """Client that sends keys to ``service`` and persists every call.

    Calls are checkpointed every ``wave`` requests, by default an hour's worth. A restart or a lost
    executor therefore only resends requests since the last checkpoint, which is safe for a
    read-only service. Speculative execution is rejected because two attempts of the same task
    would share rate limit slots.
    """

    service: Service
    limit: RateLimit = field(default_factory=RateLimit)
    clock: Clock = field(default_factory=Clock)
    batch_size: int = LOOKUP_BATCH_SIZE
    wave: int = 600

    def ask(
        self, keys_df: DataFrame, folder: Folder, last_sent_at: float | None = None
    ) -> DataFrame:
        """Look up ``keys_df`` and return the calls persisted in ``folder``.

        Neither reading the result nor calling ``ask`` again with the same folder resends requests.
        Failed requests are recorded like any other call, with their ``status`` or ``error``.
        """
        if folder.spark.conf.get("spark.speculation", "false") == "true":
            raise RuntimeError(
                "turn spark.speculation off: it would break the service's rate limit"
            )
        requests = store_requests(keys_df, folder / "requests", self.batch_size)
        calls_table = StoredTable(folder / "calls", from_arrow_schema(_CALL_SCHEMA))
        for start_id in range(
            calls_table.notes.get("next_id", 0), requests.id_limit, self.wave
        ):
            if start_id:
                last_sent_at = _get_last_sent_at(calls_table.read())
            pending_df = requests.bodies.where(
                col("batch_id").between(start_id, start_id + self.wave - 1)
            )
            calls_table.append(
                self._send(pending_df, last_sent_at), next_id=start_id + self.wave
            )
        calls_df = calls_table.read()
        if num_failed := get_failed_calls(calls_df).count():
            log.warning(
                "%d of %d requests failed; see %s",
                num_failed,
                requests.batches,
                calls_table.name,
            )
        return calls_df

    def _send(self, requests_df: DataFrame, last_sent_at: float | None) -> DataFrame:
        # Cap lanes at the number of concurrent tasks; a queued lane would waste its time slots.
        spark = requests_df.sparkSession
        max_tasks = spark.sparkContext.defaultParallelism // int(
            spark.conf.get("spark.task.cpus", "1")
        )
        rate_limit = replace(self.limit, lanes=max(1, min(self.limit.lanes, max_tasks)))
        service, clock = self.service, self.clock

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lane = TaskContext.get().partitionId()
            sent_at = last_sent_at
            for batch in batches:
                calls = batch.to_pylist()
                for call in calls:
                    call["sent_at"] = sent_at = rate_limit.wait_for_slot(
                        clock, lane, sent_at
                    )
                    try:
                        call["status"], call["body"] = service(call["request"])
                    except Exception as error:
                        call["error"] = f"{type(error).__name__}: {error}"
                yield pa.RecordBatch.from_pylist(calls, _CALL_SCHEMA)

        partitioned_df = requests_df.select("batch_id", "request").repartition(
            rate_limit.lanes
        )
        return partitioned_df.mapInArrow(
            send_partition, from_arrow_schema(_CALL_SCHEMA)
        )


def lookup_with_retries(
    clients: Sequence[LookupClient], keys_df: DataFrame, folder: Folder
) -> DataFrame:
    """Try each client in order, retrying only the keys that still have no supplier.

    Returns ``attempts`` and ``supplier_id`` per key, taking the smallest ID if several were
    returned. Each attempt persists its calls in ``folder``, so a restart resumes where it left off.
    Keys still unresolved after the last attempt are written to the ``given_up`` table there.
    """
    if not clients:
        raise ValueError("at least one attempt is needed")
    attempt_dfs, last_sent_at = [], None
    for attempt, client in enumerate(clients, 1):
        calls_df = client.ask(keys_df, folder / f"attempt-{attempt}", last_sent_at)
        attempt_dfs.append(calls_df)
        outcomes_df = with_unresolved_keys(calls_df)
        keys_df = outcomes_df.select(inline("unresolved"))
        last_sent_at, num_unresolved = outcomes_df.agg(
            F.max("sent_at"), F.sum(size("unresolved"))
        ).first()
        if not num_unresolved:
            break
    StoredTable(folder / "given_up", keys_df.schema).replace(keys_df)

    calls_df = union_all(attempt_dfs)
    requested_df = parse_requested_keys(calls_df).withColumn("asked", lit(True))
    responses_df = parse_supplier_records(calls_df).withColumnRenamed("sn", "serial")
    return (
        requested_df.unionByName(responses_df, allowMissingColumns=True)
        .groupBy("product_id", "serial")
        .agg(
            count("asked").cast("int").alias("attempts"),
            F.min("supplier_id").alias("supplier_id"),
        )
        .where(col("attempts") > 0)
    )


def _get_last_sent_at(calls_df: DataFrame) -> float | None:
    return calls_df.agg(F.max("sent_at")).first()[0]
