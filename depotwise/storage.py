"""Folders on the cluster's shared storage, and scratch tables that truncate lineage.

The library only deletes data it created: :meth:`Folder.discard` deletes folders created by
:meth:`Folder.new_child` in this run and is a no-op for any other path.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from depotwise.session import session_settings

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

MaterializeFn = Callable[[DataFrame], DataFrame]

_made_here: set[str] = set()
_scratch_folders: list[Folder] = []


@dataclass(frozen=True)
class Folder:
    """A folder at any URI that Spark can write to. It need not exist yet."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __truediv__(self, name: str) -> Folder:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not the name of an entry in {self.uri}")
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def made_here(self) -> bool:
        """Whether this process created the folder or one of its ancestors."""
        parts = self.uri.split("/")
        ancestors = ("/".join(parts[:end]) for end in range(1, len(parts) + 1))
        return ".." not in parts and not _made_here.isdisjoint(ancestors)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._path)
        return self

    def new_child(self, label: str) -> Folder:
        """Create a uniquely named subfolder owned by this process."""
        child = (self / f"{label}-{uuid.uuid4().hex}").create()
        _made_here.add(child.uri)
        return child

    def resumed_child(self, name: str) -> Folder:
        """Reclaim ownership of a subfolder that this run recorded creating before a restart."""
        if not re.fullmatch(r"\w+-[0-9a-f]{32}", name):
            raise ValueError(f"{name!r} is not a name that a run gives its folders")
        child = self / name
        _made_here.add(child.uri)
        return child

    def discard(self) -> bool:
        """Delete the folder if this process created it, and return whether it was deleted."""
        if not self.made_here:
            return False
        self._file_system.delete(self._path, True)
        _made_here.discard(self.uri)
        return True

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, including the file system's scheme and authority."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def move_to(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Atomically write a small JSON file, which must not already exist."""
        temp_file = self / f"_{name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _glob(self, pattern: str):
        # Escape glob characters in the folder URI so that only the pattern is expanded.
        escaped_uri = "".join(f"\\{c}" if c in "\\*?[]{}" else c for c in self.uri)
        return (
            self._file_system.globStatus(
                (Folder(self.spark, escaped_uri) / pattern)._path
            )
            or []
        )

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's configured checkpoint directory.

    Only a local session falls back to a temporary folder, because on a cluster that folder would
    not be shared between nodes.
    """
    sc = spark.sparkContext
    uri = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not uri:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="depotwise-"))
        uri = sc.getCheckpointDir()
    return Folder(spark, uri)


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a folder on shared storage that is kept until :func:`delete_scratch_folders` runs."""
    folder = _new_scratch_folder(spark, label)
    _scratch_folders.append(folder)
    return folder


def delete_scratch_folders() -> None:
    """Delete this process's scratch folders. DataFrames that still read them become unusable."""
    while _scratch_folders:
        _scratch_folders.pop().discard()


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to a scratch table, which survives executor loss, and read it back."""
    return _read_back(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[MaterializeFn]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit."""
    folder = _new_scratch_folder(spark, label)
    try:
        yield lambda rows: _read_back(rows, folder.new_child("rows"))
    finally:
        folder.discard()


@contextmanager
def scratch_table(rows: DataFrame, label: str = "rows") -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit."""
    with scratch_tables(rows.sparkSession, label) as materialize_fn:
        yield materialize_fn(rows)


def materialize_with_metric(
    rows: DataFrame, metric: Column, label: str
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("value")), label
    )
    return materialized_df, observation.get["value"]


def _new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    return (shared_folder(spark) / "depotwise").new_child(label)


def _read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.mode("append").options(**_NO_SUCCESS_FILE_OPTIONS).parquet(
            folder.uri
        )
    return folder.spark.read.schema(rows.schema).parquet(folder.uri)
