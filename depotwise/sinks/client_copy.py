"""Client-side COPY from the executors, for databases that cannot access the staged files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from importlib import import_module
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql.functions import concat, lit, xxhash64

from depotwise.session import session_settings
from depotwise.sinks.csv_stage import StagedCsv

# Opens a connection on an executor. As in psycopg, the connection must commit when its ``with``
# block exits, and ``cursor().copy(statement)`` must be a context manager for writing bytes.
ConnectionFactory = Callable[[], Any]

# Records may span lines, so files must not be split. These settings give one partition per file.
_NO_FILE_SPLIT_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"),
    str(1 << 40),
)
_LINES_PER_WRITE = 2000


def stream_files(
    staged: StagedCsv, statement: str, connect: ConnectionFactory, max_connections: int
) -> None:
    """Run the COPY ``statement`` once per staged file, streaming the file in chunks.

    The files are read through Spark, so they can be in any storage that Spark supports.
    """

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in batches
        )
        for _, file_rows in groupby(rows, itemgetter(0)):
            with connect() as connection, connection.cursor().copy(statement) as copy:
                while chunk := b"".join(
                    line for _, line in islice(file_rows, _LINES_PER_WRITE)
                ):
                    copy.write(chunk)
        return iter(())

    spark = staged.folder.spark
    lines_df = spark.read.text(staged.folder.uri, lineSep="\n").select(
        xxhash64("_metadata.file_name").alias("file"),
        concat("value", lit("\n")).cast("binary").alias("line"),
    )
    with session_settings(spark, _NO_FILE_SPLIT_CONF):
        copy_df = lines_df.coalesce(max_connections).mapInArrow(
            copy_partition, "unused int"
        )
        copy_df.write.format("noop").mode("append").save()


def psycopg_connect(dsn: str, password: str | None) -> ConnectionFactory:
    """Return a PostgreSQL connection factory. ``psycopg`` must be installed on the executors."""

    def connect() -> Any:
        return import_module("psycopg").connect(dsn, password=password)

    return connect
