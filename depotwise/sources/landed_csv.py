"""Parsing and validation of CSV files landed by upstream systems.

A *file* here is a row with an ``object_id`` and the file's content as ``body``. The content is a
header followed by records, terminated by LF or CRLF and delimited by ``;``. A field containing
``;``, ``"`` or a line break is quoted, with its quotes doubled; a quote opens a quoted field only
at the start of a field. Empty fields are null, whitespace is preserved and empty lines are skipped.

Spark's CSV reader is unsuitable here: it applies one column order to all files, silently repairs
malformed quoting and does not number records. Files are parsed with built-in expressions instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    get,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from depotwise.functions.typed_text import is_malformed, parse_as
from depotwise.operators.joins import anti_join, deduplicate_by_key, union_all
from depotwise.sources.tables import get_table_schema
from depotwise.storage import materialize

CSV_FEEDS = ("stock", "defect_doc", "product")

# Possessive quantifiers keep matching linear and avoid stack overflows on input of any length.
_RECORD_PATTERN = r'(?:(?<![^;\n])"(?:[^"]++|"")*+"?|[^"\r\n]++|"|\r(?!\n|\z))++'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^;"]*+)'

_ERROR_SCHEMA = (
    "struct<position: int, reason: string, column_name: string, bad_value: string>"
)


@dataclass(frozen=True)
class Layout:
    """The expected schema and parsing options. Columns match by header name or ``by_position``.

    By name, missing columns are null and unknown columns are ignored. By position, the header is
    skipped. In a ``lossless`` export, a quoted empty field is an empty string and timestamps may
    have fractional seconds. For files read from a folder, a quote left open for
    ``max_record_lines`` is treated as malformed, so that an unmatched quote cannot pull a huge file
    into a single task.
    """

    schema: StructType
    by_position: bool = False
    lossless: bool = False
    max_record_lines: int = 200_000

    def traced_schema(self, id_type: str = "bigint") -> StructType:
        """Return the schema with a leading ``object_id``, for tables that track row lineage."""
        return StructType(
            [StructField("object_id", DataType.fromDDL(id_type)), *self.schema]
        )

    def values(self) -> list[Column]:
        """Return expressions that parse a record's fields into typed columns."""
        return [
            parse_as(self._text(column.name), column.dataType, self.lossless).alias(
                column.name
            )
            for column in self.schema
        ]

    def with_fault(self, records_df: DataFrame) -> DataFrame:
        """Add ``fault``: a record's ``structure`` error, else its leftmost ``value`` error."""
        expected_field_count = (
            lit(len(self.schema)) if self.by_position else array_size("header")
        )
        is_well_formed = coalesce(
            array_size("fields") == expected_field_count, lit(False)
        )
        errors = [
            when(
                ~is_well_formed, struct(lit(0), lit("structure"), lit(None), lit(None))
            )
        ]
        non_string_cols = {
            f"_text_{n}": c
            for n, c in enumerate(self.schema)
            if c.dataType != StringType()
        }
        for raw_col, column in non_string_cols.items():
            value_error = struct(
                self._position(column.name), lit("value"), lit(column.name), raw_col
            )
            errors.append(
                when(
                    is_malformed(col(raw_col), column.dataType, self.lossless),
                    value_error,
                )
            )
        return (
            records_df.withColumns(
                {
                    raw_col: self._text(column.name)
                    for raw_col, column in non_string_cols.items()
                }
            )
            .withColumn(
                "fault",
                array_min(array(*(error.cast(_ERROR_SCHEMA) for error in errors))),
            )
            .drop(*non_string_cols)
        )

    def _position(self, name: str) -> Column:
        if self.by_position:
            return lit(self.schema.names.index(name) + 1)
        return _header_position(name)

    def _text(self, name: str) -> Column:
        return get("fields", self._position(name) - 1)


@dataclass(frozen=True)
class ValidatedRecords:
    """Records parsed once and materialized, with an error summary for each invalid file.

    Each row of ``findings`` holds a file's bad record count and its first error.
    """

    stored: DataFrame
    findings: DataFrame

    @classmethod
    def of(cls, records_df: DataFrame, layout: Layout) -> ValidatedRecords:
        parsed_df = layout.with_fault(records_df).withColumn(
            "values", struct(*layout.values())
        )
        materialized_df = materialize(parsed_df.drop("header", "fields"), "records")
        first_error = F.min(
            struct("record_no", "fault.reason", "fault.column_name", "fault.bad_value")
        )
        errors_df = (
            materialized_df.filter(col("fault").isNotNull())
            .groupBy("object_id")
            .agg(count("*").alias("bad_records"), first_error.alias("first"))
            .select("object_id", "bad_records", "first.*")
        )
        # Materialized, the summary has a known size; if small, it is broadcast to avoid a shuffle.
        return cls(materialized_df, materialize(errors_df, "findings"))

    def refused(self, files: DataFrame) -> DataFrame:
        return files.join(self.findings, "object_id").distinct()

    def sound_records(self) -> DataFrame:
        """Return the typed records of valid files, with ``record_no`` and file-level columns."""
        excluded_cols = {
            "fault",
            "values",
            *self.stored.schema["values"].dataType.names,
        }
        valid_df = self.stored.join(self.findings, "object_id", "left_anti")
        return valid_df.select(
            *(name for name in valid_df.columns if name not in excluded_cols),
            "values.*",
        )


def get_feed_layout(feed: str, by_position: bool = False) -> Layout:
    """Return a feed's layout: the schema of the table with the same name, without ``loaded_at``."""
    table_schema = get_table_schema(feed)
    return Layout(
        StructType([c for c in table_schema if c.name != "loaded_at"]), by_position
    )


def get_feed_files(landed_df: DataFrame, *feeds: str) -> DataFrame:
    """Return the landed files of the given feeds, including duplicate deliveries."""
    return landed_df.filter(col("feed").isin(*feeds)).select(
        "object_id", "feed", "landed_at", "body"
    )


def parse_header() -> Column:
    """Parse a file's column names; null if the header is missing or has malformed quoting."""
    return split_fields(
        regexp_substr("body", lit(_RECORD_PATTERN)), empty="", quoted_empty=""
    )


def get_field_by_name(name: str) -> Column:
    """Return a record's raw field value for the given header name."""
    return get("fields", _header_position(name) - 1)


def split_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per header or record, keeping all columns except ``body``.

    Adds ``header``, ``record_no`` (0 for the header; null in the single row of an empty file) and
    ``fields``, which is null if the quoting is malformed.
    """
    raw_lines = regexp_extract_all("body", lit(_RECORD_PATTERN), 0)
    parsed_lines = transform(raw_lines, lambda line: split_fields(line))
    return (
        files.withColumn("header", parse_header())
        .select("*", posexplode_outer(parsed_lines).alias("record_no", "fields"))
        .drop("body")
    )


def split_records(files: DataFrame) -> DataFrame:
    """Return the data records from :func:`split_lines`, excluding headers and empty files."""
    return split_lines(files).filter(col("record_no") > 0)


def bad_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Return each distinct bad record with its ``reason``, ``column_name`` and ``bad_value``.

    Duplicate deliveries are removed from the small result, which avoids shuffling file bodies.
    """
    # Use a generator: a filter would get its own copy of every validation expression.
    inlined_error = inline(when(col("fault").isNotNull(), array("fault")))
    return (
        layout.with_fault(split_records(files))
        .select("object_id", "record_no", inlined_error)
        .drop("position")
        .distinct()
    )


def load_decision() -> Column:
    """Return ``skip``, ``refuse`` or ``load`` from a file's ``record_count`` and ``bad_records``."""
    is_empty = col("record_count") == 0
    has_bad_records = col("bad_records") > 0
    return when(is_empty, "skip").when(has_bad_records, "refuse").otherwise("load")


def load_decisions(files: DataFrame, layout: Layout) -> DataFrame:
    """Return each distinct file's record counts and whether to ``load``, ``skip`` or ``refuse``."""
    record_no = col("record_no")
    is_bad_record = (record_no > 0) & col("fault").isNotNull()
    # Duplicate deliveries affect neither aggregate, so file bodies need no shuffle to deduplicate.
    return (
        layout.with_fault(split_lines(files))
        .groupBy("object_id")
        .agg(
            zeroifnull(F.max(record_no)).cast("bigint").alias("record_count"),
            count_distinct(when(is_bad_record, record_no)).alias("bad_records"),
        )
        .withColumn("decision", load_decision())
    )


def get_valid_files(files: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate files by ``object_id`` and exclude those in ``rejected_df``."""
    return anti_join(deduplicate_by_key(files, "object_id"), rejected_df, "object_id")


def validate_files(files: DataFrame, layout: Layout) -> ValidatedRecords:
    return ValidatedRecords.of(
        split_records(deduplicate_by_key(files, "object_id")), layout
    )


def refused_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Return each distinct file that contains a bad record, with its error summary."""
    return validate_files(files, layout).refused(files)


def parse_valid_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Return the typed records of valid files, with ``record_no`` and file-level columns."""
    return validate_files(files, layout).sound_records()


def validate_each_feed(
    landed_df: DataFrame, check: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    """Run ``check`` on each CSV feed with its own layout and union the results, adding ``feed``."""
    result_dfs = (
        check(get_feed_files(landed_df, feed), get_feed_layout(feed)).withColumn(
            "feed", lit(feed)
        )
        for feed in CSV_FEEDS
    )
    return union_all(result_dfs)


def split_fields(
    line: Column, empty: str | None = None, quoted_empty: str | None = None
) -> Column:
    """Split a record into field values; null if its quoting is malformed.

    Unquoted empty fields become ``empty`` and quoted empty fields become ``quoted_empty``.
    """

    def unquote(raw_field: Column) -> Column:
        unescaped = replace(
            raw_field.substr(lit(2), length(raw_field) - 2), lit('""'), lit('"')
        )
        empty_cases = when(raw_field == "", empty).when(raw_field == '""', quoted_empty)
        return empty_cases.when(raw_field.startswith('"'), unescaped).otherwise(
            raw_field
        )

    terminated_line = concat(line, lit(";"))
    raw_fields = when(~line.contains('"'), split(line, ";")).when(
        terminated_line.rlike(rf"^(?:{_FIELD_PATTERN};)++\z"),
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN});"), 1),
    )
    return transform(raw_fields, unquote)


def _header_position(name: str) -> Column:
    return array_position("header", name).cast("int")
