"""Tests that intermediate data uses the session's configured checkpoint directory."""

from types import SimpleNamespace

import pytest

from pitchcast.errors import JobError
from pitchcast.session import get_shared_dir


def make_fake_cluster_session(conf, current_checkpoint_dir=None):
    """Return a fake cluster session and a list that records its ``setCheckpointDir`` calls."""
    recorded_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: current_checkpoint_dir,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), recorded_dirs


@pytest.mark.parametrize(
    "in_use, n_changes",
    [(None, 1), ("file:/scratch/1", 1), ("hdfs://name:8020/shared/1", 0)],
)
def test_uses_configured_checkpoint_dir(in_use, n_changes):
    session, recorded_dirs = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}, in_use
    )
    assert get_shared_dir(session) == "hdfs:///shared"
    assert recorded_dirs == ["hdfs:///shared"] * n_changes


def test_cluster_requires_checkpoint_dir():
    session, _ = make_fake_cluster_session({})
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
