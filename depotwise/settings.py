"""Business constants. Most are default values for job and report parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

# Sentinel period under which the balance register stores the current balance.
CURRENT_PERIOD = datetime(3999, 11, 1)

# Placeholder that the accounting system writes for a missing key.
UNSET_KEY = "00000000-0000-0000-0000-000000000000"

# Divisions included in the branch dimension.
REPORTED_DIVISIONS = (790, 798, 871, 872, 873, 874, 875, 876, 877, 878, 993)

# Source timestamps are local times in this time zone.
BUSINESS_TIMEZONE = "Europe/Moscow"

# Default reporting date range, and the as-of time just after it ends.
# REPORT_DATE is the date of REPORT_TIME in the business time zone.
FIRST_DAY = date(2021, 3, 1)
LAST_DAY = date(2023, 2, 28)
REPORT_TIME = datetime(2023, 2, 28, 21, 30, tzinfo=UTC)
REPORT_DATE = date(2023, 3, 1)

# An item is overdue once it has been in the same status for more than this many days.
OVERDUE_DAYS = 30

# Train/test cutoff: models train on data known before this date and are evaluated on later data.
TRAIN_UNTIL = date(2022, 11, 1)

# Supplier service rate limits: keys per request and delay between requests.
LOOKUP_BATCH_SIZE = 100
LOOKUP_INTERVAL_SECONDS = 6


@dataclass(frozen=True)
class Operations:
    """Document ``op`` values for each step of the defect-handling workflow."""

    intake: str = "intake"
    assess: str = "assess"
    approve: str = "approve"
    close: str = "close"

    @property
    def steps(self) -> tuple[str, str]:
        """The two operations that change an item's status."""
        return self.assess, self.approve


OPERATIONS = Operations()


@dataclass(frozen=True)
class FactScope:
    """Register filter for the defective-stock fact table; ``branch_id=None`` means all branches."""

    branch_id: str | None
    status_id: str = "defective"
    operations: Operations = OPERATIONS


CENTRAL_DEPOT = FactScope(branch_id="d6ed4ec9-315a-11ec-9f07-025e7a19c3e8")
