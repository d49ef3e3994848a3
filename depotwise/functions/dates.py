"""Wall-clock times, calendar arithmetic and date keys."""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    datediff,
    lit,
    month,
    raise_error,
    regexp_replace,
    sequence,
    substring,
    transform,
    trunc,
    try_to_date,
    when,
    year,
)

from depotwise.settings import BUSINESS_TIMEZONE


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """A zone-less time literal; a date stands for its midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def local_time_literal(instant: datetime, zone: str = BUSINESS_TIMEZONE) -> Column:
    """What the clocks of ``zone`` show at ``instant``, as one literal for the whole run."""
    if instant.tzinfo is None:
        raise ValueError(f"the run time {instant} needs a time zone")
    return timestamp_ntz_literal(
        instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
    )


def in_time_range(time: Column, start: date | datetime, end: date | datetime) -> Column:
    """Whether ``start <= time < end``, in a form that scans can push down."""
    return (time >= timestamp_ntz_literal(start)) & (time < timestamp_ntz_literal(end))


def calendar_days_between(start: Column, end: Column) -> Column:
    """The midnights between two times: from 23:59 to 00:01 is one day."""
    return datediff(end.cast("date"), start.cast("date"))


def seconds_between(start: Column, end: Column) -> Column:
    """The exact wall-clock seconds from ``start`` to ``end``, as a decimal."""
    return (end - start).cast("decimal(18,6)")


def descending_time_key(time: Column) -> Column:
    """A sort key under which later times come first, for use inside ``min(struct(...))``."""
    return timestamp_ntz_literal(date(1970, 1, 1)) - time


def truncate_to_month(time: Column) -> Column:
    """The first day of the month."""
    return trunc(time.cast("date"), "month")


def month_sequence(first: Column, last: Column) -> Column:
    """The array of month starts from ``first`` to ``last``, which must not be earlier."""
    span = (year(last) - year(first)) * 12 + month(last) - month(first)
    return transform(sequence(lit(0), span), lambda step: add_months(first, step))


def date_key_digits(key: Column) -> Column:
    """The ``yyyyMMdd`` part of a date key, which may carry further digits."""
    return substring(key.cast("string"), 1, 8)


def date_from_key(key: Column, strict: bool = False) -> Column:
    """Decode a date key such as 20220131.

    A key that is short, negative or no real date gives null, or fails the job if ``strict``.
    """
    digits = date_key_digits(key)
    decoded = when(digits.rlike(r"^\d{8}$"), try_to_date(digits, "yyyyMMdd"))
    if not strict:
        return decoded
    failure = raise_error(concat(lit("malformed date key "), key.cast("string")))
    return when(key.isNotNull(), coalesce(decoded, failure))


def day_first_text(time: Column) -> Column:
    """A time written like ``31.01.2023 14:05:09``.

    ``date_format`` would pass the time through the session's zone and shift it in a clock change.
    """
    iso = r"^(\d+)-(\d\d)-(\d\d) (\d\d:\d\d:\d\d).*"
    return regexp_replace(time.cast("string"), iso, "$3.$2.$1 $4")
