"""Lossless staging of rows as semicolon-delimited CSV for downstream tasks and systems.

Binary values are hex-encoded. Single-column data gets an empty padding column, since its nulls
would otherwise be written as blank lines, which readers skip.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unhex
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from depotwise.functions.identifiers import quoted_col
from depotwise.sinks.commits import (
    Commit,
    update_commit_metadata,
    write_commit,
    draft_folder,
    get_latest_commit,
    read_commit_metadata,
)
from depotwise.storage import Folder

# UTF-8 with a header, ';' as delimiter and quotes escaped by doubling. Null is an empty field and
# an empty string is "". Setting lineSep stops the reader from normalising line breaks in values.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "header": True,
    "sep": ";",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Gzip needs no native library, and readers detect it from the ``.csv.gz`` extension.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Types that round-trip through CSV without loss.
_SUPPORTED_TYPES = set(
    "string binary boolean byte short integer long decimal float double date timestamp "
    "timestamp_ntz".split()
)

# Multiline CSV files are not splittable, so each must be small enough for a single task.
_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class StagedCsv:
    """A fully written folder of CSV part files."""

    folder: Folder
    schema: StructType
    rows: int

    @property
    def file_schema(self) -> StructType:
        """The physical schema of the files: binary columns as strings, plus any padding column."""
        type_overrides = {BinaryType(): StringType()}
        data_fields = (
            StructField(c.name, type_overrides.get(c.dataType, c.dataType))
            for c in self.schema
        )
        return StructType(
            [
                *data_fields,
                *(StructField(n, StringType()) for n in _padding(self.schema)),
            ]
        )

    def read(self) -> DataFrame:
        """Read the rows with their declared schema, failing on a bad header or malformed record."""
        return (
            self.folder.spark.read.schema(self.file_schema)
            .options(
                **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
            )
            # The reader substitutes nullValue for an unquoted empty field, then parses it as null.
            # A random sentinel matches no real value, so "" and \N are both preserved.
            .option("nullValue", uuid.uuid4().hex)
            .csv(self.folder.uri)
            .select(*_convert_binary_columns(unhex, self.schema))
        )

    def files(self) -> list[str]:
        uri = self.folder.qualified_uri()
        return [f"{uri}/{name}" for name in self.folder.names("part-*")]


class CsvStage:
    """A staging location that holds at most one current extract.

    A ``compressed`` stage gzips its files, which not every database's bulk loader supports.
    """

    def __init__(
        self, location: Folder, run_id: str | None = None, compressed: bool = False
    ) -> None:
        self.location = location
        self._run_id = run_id
        self._compressed = compressed

    @classmethod
    def of_run(cls, work_dir: Folder, name: str) -> CsvStage:
        """Return a stage in ``work_dir``. A persisted run ID keeps file ownership over restarts."""
        if "run_id" not in read_commit_metadata(work_dir):
            update_commit_metadata(work_dir, run_id=uuid.uuid4().hex)
        return cls(work_dir / name, read_commit_metadata(work_dir)["run_id"])

    def current(self) -> StagedCsv | None:
        commit = get_latest_commit(self.location)
        if not commit.folders:
            return None
        schema = StructType.fromJson(commit.notes["schema"])
        return StagedCsv(
            self.location / commit.folders[0], schema, commit.notes["rows"]
        )

    def write(self, df: DataFrame, allow_empty: bool = True) -> StagedCsv | None:
        """Atomically replace the current extract with ``df``.

        If ``df`` is empty and ``allow_empty`` is false, stage nothing and return ``None``. Raises
        ``ValueError`` for column types that do not round-trip through CSV, such as arrays.
        """
        unsupported_cols = [
            c.simpleString()
            for c in df.schema
            if c.dataType.typeName() not in _SUPPORTED_TYPES
        ]
        if unsupported_cols:
            raise ValueError(
                f"CSV cannot hold these columns unchanged: {', '.join(unsupported_cols)}"
            )
        padding_cols = (
            lit(None).cast("string").alias(name) for name in _padding(df.schema)
        )
        encoded_df = df.select(
            *_convert_binary_columns(F.hex, df.schema), *padding_cols
        )
        base_commit = get_latest_commit(self.location)
        observation = Observation()
        writer = encoded_df.observe(observation, count("*").alias("rows")).write.mode(
            "append"
        )
        writer = writer.options(
            **_CSV_OPTIONS, **_TIME_FORMATS, maxRecordsPerFile=_ROWS_PER_FILE
        )
        if self._compressed:
            writer = writer.options(**_COMPRESSION_OPTIONS)
        with draft_folder(self.location) as folder:
            writer.csv(folder.uri)
        staged = StagedCsv(folder, df.schema, observation.get["rows"])
        if not (staged.rows or allow_empty):
            folder.discard()
            return None
        metadata = {
            "schema": df.schema.jsonValue(),
            "rows": staged.rows,
            "run_id": self._run_id,
        }
        write_commit(self.location, base_commit, [folder.name], **metadata)
        self._discard(base_commit)
        return staged

    def clear(self) -> None:
        """Clear the current extract, and delete its files if this run wrote them."""
        base_commit = get_latest_commit(self.location)
        if base_commit.folders:
            write_commit(self.location, base_commit, [])
            self._discard(base_commit)

    def _discard(self, old_commit: Commit) -> None:
        is_same_run = self._run_id and old_commit.notes.get("run_id") == self._run_id
        for name in old_commit.folders:
            (
                self.location.resumed_child(name)
                if is_same_run
                else self.location / name
            ).discard()


def _convert_binary_columns(
    convert: Callable[[Column], Column], schema: StructType
) -> list[Column]:
    return [
        (
            convert(quoted_col(c.name)).alias(c.name)
            if c.dataType == BinaryType()
            else quoted_col(c.name)
        )
        for c in schema
    ]


def _padding(schema: StructType) -> list[str]:
    return [f"{schema.names[0]}_padding"] if len(schema) == 1 else []
