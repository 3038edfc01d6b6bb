"""Tests for the shared folder, concurrent steps and default Spark settings."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from frostbay.workspace import (
    default_setting,
    output_folder,
    run_concurrently,
    shared_folder,
)


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_output_folder_defaults_to_unique_path_under_checkpoint_dir():
    session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://store/shared/"}
    )
    first = output_folder(session, None)
    second = output_folder(session, None)
    assert first != second and first.startswith("hdfs://store/shared/frostbay-")


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}))


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_fake_session("local[2]", {})
    assert shared_folder(session) == shared_folder(session) == str(*tmp_path.iterdir())


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_default_setting_is_scoped_to_block_and_does_not_override_session_conf(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    set_key = "spark.sql.shuffle.partitions"
    with default_setting(spark, unset_key, 3), default_setting(spark, set_key, 999):
        assert spark.conf.get(unset_key) == "3" and spark.conf.get(set_key) != "999"
    assert (
        spark.conf.get(unset_key, None) is None
        and spark.conf.get(set_key, None) is not None
    )
