"""Strict parsing of strings into typed values.

Spark's casts trim, round and accept many formats. Loads must reject values they cannot store
losslessly, so each parser here accepts one canonical format and returns null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def parse_integral(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an integer such as ``3`` or ``3.0``; return null for a fraction or on overflow.

    Tools that store nullable integers as floats write them with a trailing ``.0``.
    """
    integer_part = substring_index(text, ".", 1)
    return when(text.rlike(r"^-?\d+(\.0+)?\z"), integer_part.try_cast(data_type))


def parse_as(text: Column, data_type: DataType, subsecond: bool = False) -> Column:
    """Parse ``text`` as ``data_type``; return null if it is malformed or would need rounding.

    Timestamps may have fractional seconds only if ``subsecond`` is set.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_integral(text, data_type)
    return when(
        text.rlike(rf"^{_pattern_for_type(data_type, subsecond)}\z"),
        text.try_cast(data_type),
    )


def is_malformed(text: Column, data_type: DataType, subsecond: bool = False) -> Column:
    """Check whether ``text`` is non-null but cannot be parsed by :func:`parse_as`."""
    return text.isNotNull() & parse_as(text, data_type, subsecond).isNull()


def _pattern_for_type(data_type: DataType, subsecond: bool) -> str:
    match data_type:
        case DecimalType(scale=scale):
            return rf"-?\d+(\.(?=\d)\d{{0,{scale}}}0*)?"
        case DoubleType():
            return r"-?\d+(\.\d+)?"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return rf"{_DATE_PATTERN} \d\d:\d\d:\d\d" + (
                r"(\.\d{1,6})?" if subsecond else ""
            )
    raise TypeError(f"{data_type.simpleString()} has no text form in staged files")
