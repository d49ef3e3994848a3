"""A time range filter that applies to DataFrames, stored tables and databases."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from depotwise.functions.dates import timestamp_ntz_literal
from depotwise.functions.identifiers import quoted_col


@dataclass(frozen=True)
class Period:
    """A filter on ``column`` for the range [``start``, ``end``); ``or_null`` also matches nulls.

    Unlike a SQL predicate, a period enables partition pruning on tables partitioned by month.
    """

    column: str
    start: datetime | None = None
    end: datetime | None = None
    or_null: bool = False

    @classmethod
    def year(cls, column: str, year: int) -> Period:
        return cls(column, datetime(year, 1, 1), datetime(year + 1, 1, 1))

    def overlaps(self, start: datetime, end: datetime) -> bool:
        return (self.start or start) < end and start < (self.end or end)

    def covers(self, start: datetime, end: datetime) -> bool:
        return (self.start or start) <= start and end <= (self.end or end)


def to_filter_condition(predicate: Period | Column | str) -> Column:
    """Convert a period, a Spark SQL predicate or a column to a boolean ``Column``."""
    if not isinstance(predicate, Period):
        return expr(predicate) if isinstance(predicate, str) else predicate
    time_col = quoted_col(predicate.column)
    in_range = time_col.isNotNull()
    if predicate.start:
        in_range &= time_col >= timestamp_ntz_literal(predicate.start)
    if predicate.end:
        in_range &= time_col < timestamp_ntz_literal(predicate.end)
    return in_range | time_col.isNull() if predicate.or_null else in_range
