"""Tests for scratch storage locations and deletion safeguards."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from depotwise.storage import Folder, materialize, scratch_table, shared_folder


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_discard_deletes_only_folders_created_by_this_process(spark, folder, tmp_path):
    (tmp_path / "theirs").mkdir()
    owned_folder = folder.new_child("ours")
    for unowned_folder in (
        folder,
        folder / "theirs",
        Folder(spark, f"{owned_folder.uri}/../theirs"),
    ):
        assert not unowned_folder.discard()
    assert (owned_folder / "inner").create().discard()
    assert owned_folder.discard()
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_child_name_validation_prevents_path_traversal(folder, name):
    with pytest.raises(ValueError, match="not the name of an entry"):
        folder / name


def test_write_json_does_not_overwrite_existing_file(folder):
    folder.write_json("state.json", {"ключ": 1})
    with pytest.raises(FileExistsError):
        folder.write_json("state.json", {"ключ": 2})
    assert folder.read_json("state.json") == {"ключ": 1}


def test_shared_folder_uses_configured_checkpoint_dir_without_resetting_it():
    spark = session("yarn", "hdfs:///shared")
    assert shared_folder(spark).uri == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session(master, None))


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        shared_folder(spark).name in path for path in materialized_df.inputFiles()
    )


def test_scratch_table_is_deleted_on_context_exit(spark):
    with scratch_table(spark.range(5)) as scratch_df:
        data_file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
        assert data_file.exists()
    assert not data_file.parent.exists()
