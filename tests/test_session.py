"""Tests for intermediate result storage and temporary session config overrides."""

from unittest.mock import Mock

import pytest

from siltgate.session import pin, get_shared_dir, small_tasks


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")

    assert get_shared_dir(spark) == checkpoint_dir
    assert checkpoint_dir in pin(spark.range(1)).inputFiles()[0]


def test_cluster_does_not_fall_back_to_local_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_small_tasks_keeps_smaller_sizes_and_restores_config_on_error(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1GB")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    original_conf = session.conf.getAll

    with pytest.raises(LookupError), small_tasks(session):
        with small_tasks(session):
            assert (
                session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
                == "16k"
            )
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(16 << 20)
        raise LookupError

    assert session.conf.getAll == original_conf
