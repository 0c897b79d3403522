"""The shared folder: taken from the session, never invented on a cluster."""

import types

import pytest

from gatewatch.session import shared_dir


def _fake_session(master, configured=None):
    calls = []
    conf = types.SimpleNamespace(get=lambda key, default=None: configured if key == "spark.checkpoint.dir" else default,
                                 set=lambda key, value: calls.append((key, value)))
    context = types.SimpleNamespace(master=master, getConf=lambda: types.SimpleNamespace(get=lambda k, d=None: d),
                                    setCheckpointDir=lambda path: calls.append(("dir", path)))
    return types.SimpleNamespace(conf=conf, sparkContext=context), calls


def test_cluster_without_setting_is_refused():
    spark, _ = _fake_session("yarn")
    with pytest.raises(RuntimeError):
        shared_dir(spark)


def test_configured_folder_is_used():
    spark, calls = _fake_session("yarn", "hdfs://shared/checkpoints/")
    assert shared_dir(spark) == "hdfs://shared/checkpoints"
    assert ("dir", "hdfs://shared/checkpoints/") in calls


def test_local_session_gets_its_own_folder():
    spark, calls = _fake_session("local[2]")
    folder = shared_dir(spark)
    assert folder and ("spark.checkpoint.dir", folder) in calls
