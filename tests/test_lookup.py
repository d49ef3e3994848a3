"""Tests for supplier lookup batching, rate limiting, retries and restarts."""

from __future__ import annotations

import io
import json
import random
import urllib.request
import urllib.response
from collections import Counter
from email.message import Message
from itertools import chain, pairwise
from unittest.mock import Mock

import pytest
from depotwise.drilldown.lookup import batched_keys, request_payloads
from depotwise.jobs.lookups import lookup_request_batches, triage_calls
from depotwise.lookup.client import LookupClient, lookup_with_retries
from depotwise.lookup.pacing import SimulatedClock, RateLimit
from depotwise.lookup.service import HttpService, encode_basic_auth_token
from depotwise.sinks.table import StoredTable
from depotwise.sources.supplier_calls import (
    get_failed_calls,
    parse_requested_keys,
    parse_supplier_records,
)
from tests.builders import make_df
from tests.compare import to_multiset
from tests.services import make_recording_service, read_logged_requests


@pytest.fixture
def log(tmp_path):
    return tmp_path / "requests_received"


def make_keys_df(spark, serials):
    return make_df(
        spark, "product_id string, serial string", [("p", serial) for serial in serials]
    )


def min_interval(timestamps):
    return min(later - earlier for earlier, later in pairwise(sorted(timestamps)))


def test_each_key_is_requested_once_within_rate_limit(spark, folder, log):
    serials = [f"s{n}" for n in range(1234)] + ["", 'ё"\\\n']
    client = LookupClient(make_recording_service(log), clock=SimulatedClock(), wave=5)
    keys_df = make_keys_df(spark, [*serials, "s1", None])
    calls_df = client.ask(keys_df, folder / "lookup")
    assert to_multiset(parse_supplier_records(calls_df).select("sn")) == to_multiset(
        (serial,) for serial in serials
    )
    assert min_interval(row.sent_at for row in calls_df.collect()) >= 6

    assert to_multiset(client.ask(keys_df, folder / "lookup")) == to_multiset(calls_df)
    assert sorted(map(len, read_logged_requests(log))) == [36] + [100] * 12


def test_empty_input_sends_no_requests(spark, folder, log):
    assert (
        LookupClient(make_recording_service(log))
        .ask(make_keys_df(spark, []), folder)
        .count()
        == 0
    )
    assert read_logged_requests(log) == []


def test_concurrent_workers_respect_rate_limit_with_system_clock(spark, folder, log):
    client = LookupClient(
        make_recording_service(log), RateLimit(interval=0.1, lanes=3), batch_size=1
    )
    calls_df = client.ask(make_keys_df(spark, "abcdefghi"), folder / "lookup")
    assert min_interval(row.sent_at for row in calls_df.collect()) >= 0.1


def test_concurrency_is_capped_at_available_task_slots(spark, folder, log):
    client = LookupClient(
        make_recording_service(log),
        RateLimit(lanes=500),
        SimulatedClock(),
        batch_size=1,
    )
    calls_df = client.ask(make_keys_df(spark, map(str, range(400))), folder / "lookup")
    send_times = [row.sent_at for row in calls_df.collect()]
    assert 6 <= (max(send_times) - min(send_times)) / 399 < 6.6


def test_speculative_execution_is_rejected(log):
    folder_with_speculation = Mock(**{"spark.conf.get.return_value": "true"})
    with pytest.raises(RuntimeError, match="spark.speculation"):
        LookupClient(make_recording_service(log)).ask(Mock(), folder_with_speculation)


def test_rate_limit_holds_with_late_starts_slow_calls_and_sleep_jitter():
    rng = random.Random(4)
    rate_limit = RateLimit(lanes=5)
    send_times = []

    class JitteryClock(SimulatedClock):
        def sleep(self, seconds):
            super().sleep(seconds + rng.choice([0, 0.01, 0.049, 3]))

    for worker_id in range(rate_limit.lanes):
        clock = JitteryClock(1.7e9 + rng.uniform(0, 500))
        last_sent_at = None
        for _ in range(200):
            last_sent_at = rate_limit.wait_for_slot(clock, worker_id, last_sent_at)
            send_times.append(last_sent_at)
            clock.sleep(rng.choice([0, 1, 45]))
    assert min_interval(send_times) >= 6


def test_failed_request_is_recorded_without_aborting_others(spark, folder, log):
    client = LookupClient(
        make_recording_service(log), clock=SimulatedClock(), batch_size=1
    )
    calls_df = client.ask(
        make_keys_df(spark, ["fine", "raise", "garble", "204", "500"]),
        folder / "lookup",
    )
    assert to_multiset(parse_supplier_records(calls_df).select("sn")) == to_multiset(
        [("fine",)]
    )
    assert to_multiset(
        parse_requested_keys(get_failed_calls(calls_df), "outcome", "error").drop(
            "product_id"
        )
    ) == to_multiset(
        [
            ("http_error", "TimeoutError: no answer", "raise"),
            ("http_error", None, "500"),
            ("bad_body", None, "garble"),
        ]
    )


def test_restart_resumes_from_last_checkpoint(spark, folder, log, monkeypatch):
    client = LookupClient(
        make_recording_service(log), clock=SimulatedClock(), batch_size=1, wave=2
    )
    original_append = StoredTable.append

    def append_then_interrupt(*args, **kwargs):
        original_append(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", append_then_interrupt)
        client.ask(make_keys_df(spark, "abcde"), folder / "lookup")
    assert len(read_logged_requests(log)) == 2
    assert client.ask(make_keys_df(spark, "abcde"), folder / "lookup").count() == 5
    assert len(read_logged_requests(log)) == 5


def test_retries_request_only_unresolved_keys(spark, folder, log):
    clients = [
        LookupClient(make_recording_service(log, marker), clock=SimulatedClock())
        for marker in "123"
    ]
    keys_df = make_keys_df(spark, ["x", "x1", "x12", "x123"])
    lookup_with_retries(clients[:1], keys_df, folder / "lookup")
    rows = lookup_with_retries(clients, keys_df, folder / "lookup").collect()

    expected_attempts = {"x": 1, "x1": 2, "x12": 3, "x123": 3}
    assert {row.serial: row.attempts for row in rows} == expected_attempts
    assert (
        Counter(serial for _, serial in chain(*read_logged_requests(log)))
        == expected_attempts
    )
    assert [row.serial for row in rows if row.supplier_id is None] == ["x123"]
    assert to_multiset(
        StoredTable(folder / "lookup" / "given_up").read()
    ) == to_multiset([("p", "x123")])


def test_retries_stop_once_all_keys_are_resolved(spark, folder, log):
    client = LookupClient(make_recording_service(log), clock=SimulatedClock())
    lookup_with_retries([client] * 5, make_keys_df(spark, "ab"), folder / "lookup")
    assert (folder / "lookup").names("attempt-*") == ["attempt-1"]


def test_failed_requests_are_persisted_for_retry(spark, folder):
    calls = [
        (1, 200, "a", "[]"),
        (2, 500, "b", None),
        (2, 500, "b", None),
        (3, 200, "c", "{}"),
    ]
    triage_calls(
        make_df(
            spark, "object_id bigint, status int, request string, body string", calls
        ),
        folder,
    )
    assert to_multiset(StoredTable(folder).read()) == to_multiset(
        [(2, "http_error", "b"), (3, "bad_body", "c")]
    )


class FakeHttp(urllib.request.HTTPHandler):
    """HTTP handler that records the request and returns a stub response without network I/O."""

    def __init__(self, status):
        super().__init__()
        self.status = status

    def http_open(self, request):
        self.request = request
        body = io.BytesIO('["ё"]'.encode("utf-8-sig"))
        response = urllib.response.addinfourl(
            body, Message(), request.full_url, self.status
        )
        response.msg = ""
        return response


@pytest.mark.parametrize("status", [200, 429])
def test_http_service_sets_credentials_json_body_and_timeout(status):
    # The URL and credentials are dummy values.
    handler = FakeHttp(status)
    service = HttpService(
        "http://suppliers.invalid/",
        encode_basic_auth_token("user", "made-up"),
        5,
        (handler,),
    )
    assert service('{"k": "ж"}') == (status, '["ё"]')
    request = handler.request
    assert (request.get_method(), request.data.decode(), request.timeout) == (
        "GET",
        '{"k": "ж"}',
        5,
    )
    assert request.unredirected_hdrs["Authorization"] == "Basic dXNlcjptYWRlLXVw"
    assert service.token not in repr(service)
