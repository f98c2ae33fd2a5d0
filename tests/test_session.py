"""Tests for session helpers: scratch and checkpoint directories shared by all executors, and concurrent actions."""

from unittest import mock

import pytest

from tillwatch.session import create_scratch_dir, get_checkpoint_dir, run_concurrently


def mock_session_without_checkpoint_dir(
    master: str, configured_dir: str | None
) -> mock.Mock:
    session = mock.Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark, "test")
    second = create_scratch_dir(spark, "test")
    assert first != second
    assert first.startswith(get_checkpoint_dir(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in first


def test_uses_configured_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("yarn", "hdfs:///shared")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_config_is_required_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir(master, None))


def test_checkpoint_dir_config_is_optional_in_local_mode():
    session = mock_session_without_checkpoint_dir("local[2]", None)
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
