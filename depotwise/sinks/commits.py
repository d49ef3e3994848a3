"""Commit log that tracks the current data folders of a table or stage.

Overwriting a path with Spark deletes the old files before the new ones exist, and renaming a
folder on an object store copies it. Each write therefore goes to a new folder, which becomes
visible once a small numbered commit file under ``_commits`` references it. Only one writer per
location is supported at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Any

from depotwise.storage import Folder

_COMMIT_LOG_DIR = "_commits"


@dataclass(frozen=True)
class Commit:
    """A commit log entry: the active data folders, relative to the location, and metadata."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


def get_latest_commit(location: Folder) -> Commit:
    """Return the latest commit, or an empty commit numbered 0 if there is none.

    Commit numbers are contiguous, so an exponential search finds it without listing the log.
    """
    log_dir = location / _COMMIT_LOG_DIR

    def is_missing(number: int) -> bool:
        return not (log_dir / _commit_file_name(number)).exists()

    upper_bound = next(8**power for power in count(1) if is_missing(8**power))
    latest_number = bisect_left(range(upper_bound), True, lo=1, key=is_missing) - 1
    return (
        Commit(**log_dir.read_json(_commit_file_name(latest_number)))
        if latest_number
        else Commit()
    )


def write_commit(
    location: Folder, base_commit: Commit, folders: list[str], **metadata: Any
) -> None:
    """Commit ``folders`` as the active data, merging ``metadata`` over that of ``base_commit``.

    Raises ``FileExistsError`` if another writer has committed since ``base_commit``.
    """
    commit = Commit(base_commit.number + 1, folders, {**base_commit.notes, **metadata})
    (location / _COMMIT_LOG_DIR).write_json(
        _commit_file_name(commit.number), asdict(commit)
    )


def read_commit_metadata(location: Folder) -> dict[str, Any]:
    return get_latest_commit(location).notes


def update_commit_metadata(location: Folder, **metadata: Any) -> None:
    """Write a metadata-only commit, to record progress without changing the data."""
    base_commit = get_latest_commit(location)
    write_commit(location, base_commit, base_commit.folders, **metadata)


@contextmanager
def draft_folder(location: Folder) -> Iterator[Folder]:
    """Yield a new, uncommitted data folder, and delete it if the write fails."""
    folder = location.new_child("data")
    try:
        yield folder
    except Exception:
        folder.discard()
        raise


def list_unreferenced_folders(location: Folder) -> list[Folder]:
    """List the data folders that the latest commit does not reference, for retention cleanup.

    The result includes the uncommitted folder of any write in progress.
    """
    referenced = {
        path.partition("/")[0] for path in get_latest_commit(location).folders
    }
    return [
        location / name for name in location.names("data-*") if name not in referenced
    ]


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"
