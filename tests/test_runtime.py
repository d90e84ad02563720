"""Tests for scratch storage and session configuration."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from squadledger.runtime.filesystem import FileSystem
from squadledger.runtime.scratch import (
    application_scratch,
    materialize,
    materialize_steps,
    released_afterwards,
    get_checkpoint_dir,
)
from squadledger.runtime.session import session_defaults


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(
    spark, tmp_path, configure
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "theirs").mkdir()
    with application_scratch(spark):
        table = materialize(spark.range(5), total=F.sum("id"))
        assert Path(table.folder.path).is_relative_to(tmp_path)
        assert (table.row_count, table.measures) == (5, {"total": 10})
        with released_afterwards():
            temp_table = materialize(spark.range(1))
        assert not Path(temp_table.folder.path).exists()
        assert table.rows.count() == 5
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_cluster_requires_configured_checkpoint_dir():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)


def test_local_mode_creates_checkpoint_dir_without_modifying_spark_context():
    local_spark = Mock()
    local_spark.conf.get.return_value = (
        local_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    local_spark.sparkContext.master = "local[2]"
    checkpoint_dir = get_checkpoint_dir(local_spark)
    assert Path(checkpoint_dir.removeprefix("file:")).is_dir()
    assert get_checkpoint_dir(local_spark) == checkpoint_dir
    local_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_new_folder_raises_if_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).new_folder(str(tmp_path))


def test_session_defaults_preserve_existing_config_and_reset_on_exit(spark, configure):
    configure("example.chosen", "theirs")
    with session_defaults(spark, {"example.chosen": "ours", "example.open": "ours"}):
        assert spark.conf.get("example.chosen") == "theirs"
        assert spark.conf.get("example.open") == "ours"
    assert spark.conf.get("example.chosen") == "theirs"
    assert spark.conf.get("example.open", None) is None


def test_materialize_steps_retains_only_final_result_until_scope_exits(spark):
    steps = []

    def build():
        steps.append(materialize(spark.range(3)))
        return steps[0].rows.filter("id > 0")

    with released_afterwards():
        result = materialize_steps(build)
        fs = FileSystem(spark, result.folder.path)
        assert not fs.exists(steps[0].folder.path)
        assert result.rows.count() == 2
    assert not fs.exists(result.folder.path)
