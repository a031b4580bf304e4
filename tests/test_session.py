from types import SimpleNamespace

import pytest

from quarterwatt.session import CHECKPOINT_DIR_KEY, new_work_dir, get_shared_dir


def make_session_stub(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Create a SparkSession stub with no checkpoint directory, since a running session cannot unset it."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_checkpoint_and_work_dirs_use_configured_path():
    spark = make_session_stub("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///scratch"})
    assert new_work_dir(spark, "job").startswith("hdfs:///scratch/job-")
    assert new_work_dir(spark, "job") != new_work_dir(spark, "job")
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///scratch"


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_session_stub("yarn", {}))


def test_local_session_reuses_temp_dir():
    spark = make_session_stub("local[2]", {})
    assert (
        get_shared_dir(spark)
        == get_shared_dir(spark)
        == spark.sparkContext.getCheckpointDir()
    )
