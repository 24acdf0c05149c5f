from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, call

import pytest
from pyspark.errors import AnalysisException

from fitloom.sources.outputs import CommitStore, Outputs
from fitloom.workspace import shared_folder


def test_write_does_not_overwrite_existing_output(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    written_df = outputs.write("numbers", spark.range(3))
    with pytest.raises(AnalysisException, match="already exists"):
        outputs.write("numbers", spark.range(1))
    assert written_df.count() == 3


def test_interrupted_write_is_not_committed(spark, tmp_path):
    def fail_mid_write(path: str) -> None:
        Path(path).mkdir()
        raise ConnectionError

    store = CommitStore(spark, str(tmp_path))
    assert store.latest() is None
    first_path = store.write_next(lambda path: None)
    with pytest.raises(ConnectionError):
        store.write_next(fail_mid_write)
    assert store.latest().endswith(first_path)
    second_path = store.write_next(lambda path: None)
    assert store.latest().endswith(second_path) and len(store.paths()) == 2
    assert store.write_once(1, fail_mid_write).endswith(second_path)


def _mock_cluster_session(
    conf: dict, checkpoint_dir: str | None = None
) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: checkpoint_dir),
    )


@pytest.mark.parametrize(
    ("current", "changes"),
    [(None, 1), ("file:/elsewhere/app", 1), ("hdfs://nn/shared/app", 0)],
)
def test_shared_folder_uses_configured_checkpoint_dir(current, changes):
    session = _mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}, current
    )
    shared_folder(session)
    assert (
        session.sparkContext.setCheckpointDir.call_args_list
        == [call("hdfs:///shared/")] * changes
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_mock_cluster_session({}))
