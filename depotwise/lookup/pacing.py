"""Cluster-wide rate limiting that needs no coordination between tasks."""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from depotwise.settings import LOOKUP_INTERVAL_SECONDS


class Clock:
    """Wall clock, in seconds since the epoch."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


class SimulatedClock(Clock):
    """Clock whose ``sleep`` advances time without blocking, for services needing no throttling."""

    def __init__(self, start: float = 0.0) -> None:
        self._now = start

    def now(self) -> float:
        return self._now

    def sleep(self, seconds: float) -> None:
        self._now += seconds


@dataclass(frozen=True)
class RateLimit:
    """Rate limiter that keeps requests from ``lanes`` tasks at least ``interval`` seconds apart.

    Time slots are assigned round-robin to the lanes (one per task), and each lane sends only at the
    start of its own slots. A queued, slow or retried task skips slots but never bursts, and a slow
    response blocks only its own lane. Executor clocks must be synchronized.
    """

    interval: float = LOOKUP_INTERVAL_SECONDS
    lanes: int = 8
    # Maximum delay, in seconds, between the start of a slot and sending its request.
    tolerance: float = 0.05

    def wait_for_slot(
        self, clock: Clock, lane: int, last_sent_at: float | None
    ) -> float:
        """Block until the next valid slot for ``lane`` after ``last_sent_at``; return the time."""
        slot_duration = self.interval + self.tolerance
        cycle = slot_duration * self.lanes
        offset = slot_duration * lane
        not_before = -math.inf if last_sent_at is None else last_sent_at + self.interval
        while True:
            slot_start = (
                math.ceil((max(clock.now(), not_before) - offset) / cycle) * cycle
                + offset
            )
            clock.sleep(max(0.0, slot_start - clock.now()))
            if (now := clock.now()) <= slot_start + self.tolerance:
                return now
