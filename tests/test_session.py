from unittest.mock import Mock

import pytest

from tonemill.errors import TonemillError
from tonemill.session import new_workspace, session_settings, shared_folder


def _mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_workspaces_are_unique_under_configured_checkpoint_dir():
    session = _mock_session("yarn", "hdfs:///shared/")
    assert new_workspace(session).startswith("hdfs:///shared/tonemill-")
    assert new_workspace(session) != new_workspace(session)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(TonemillError, match="spark.checkpoint.dir"):
        shared_folder(_mock_session(master, None))


def test_local_session_creates_checkpoint_dir():
    session = _mock_session("local[2]", None)
    checkpoint_dir = shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.tonemill.unset": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.tonemill.unset", None),
    ) == ("8", None)
