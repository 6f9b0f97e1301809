"""Tests for CLI argument parsing and the Spark session's shared directory."""

from unittest.mock import Mock

import pytest

from alertrisk import cli
from alertrisk.session import get_shared_dir


def test_missing_required_option_exits_with_error(capsys):
    with pytest.raises(SystemExit):
        cli.parse_job_args("stream-scores in out".split())
    assert "required: --model-dir" in capsys.readouterr().err


def mock_cluster_session(conf: dict) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )


def test_cluster_uses_configured_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))
