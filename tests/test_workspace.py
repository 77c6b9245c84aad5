"""Test that scratch files use the session's checkpoint folder, not node-local cluster storage."""

from types import SimpleNamespace

import pytest

from tickloom.workspace import new_scratch_path, get_shared_folder


def make_session_stub(master, conf):
    """Return a SparkSession stub whose checkpoint folder has not been set yet."""
    calls = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=calls.append,
        given=calls,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local[8]"])
def test_uses_configured_checkpoint_dir(master):
    session = make_session_stub(master, {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.given == ["hdfs:///shared/"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session_stub(master, {}))


def test_scratch_path_is_unique_per_run(spark):
    first, second = (new_scratch_path(spark, "trial") for _ in range(2))
    assert first != second
    assert first.startswith(get_shared_folder(spark))
