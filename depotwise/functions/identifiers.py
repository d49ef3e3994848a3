"""Column expressions for GUIDs, serial numbers and quoted column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    substring,
    when,
)

# Whitespace found around manually entered values: space, tab and non-breaking space.
PADDING_CHARS = " \t\u00a0"

# Cleaned serial numbers shorter than this are treated as placeholders, such as "N/A".
MIN_SERIAL_LENGTH = 8

_GUID_PATTERN = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def guid_text(binary: Column, mixed_endian: bool = False) -> Column:
    """Format a 16-byte id as lowercase 8-4-4-4-12 hex, or return null for any other length.

    If ``mixed_endian``, reverse the byte order of the first three groups to match SQL Server.
    """
    groups = [
        substring(binary, *span) for span in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))
    ]
    hex_groups = [F.hex(group) for group in groups]
    if mixed_endian:
        hex_groups[:3] = [
            regexp_replace(reverse(text), "(.)(.)", "$2$1") for text in hex_groups[:3]
        ]
    return when(length(binary) == 16, lower(concat_ws("-", *hex_groups)))


def is_guid(text: Column) -> Column:
    """Check whether the string is exactly 8-4-4-4-12 hex digits, ignoring case."""
    return text.rlike(_GUID_PATTERN)


def clean_serial(sn: Column) -> Column:
    """Normalize a raw serial number by lowercasing it and trimming surrounding whitespace."""
    return btrim(lower(sn), lit(PADDING_CHARS))


def is_valid_serial(cleaned_serial: Column) -> Column:
    """Check whether a cleaned serial number is long enough to identify a unit."""
    return length(cleaned_serial) >= MIN_SERIAL_LENGTH


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots are not parsed as nested field access."""
    return col("`" + name.replace("`", "``") + "`")
