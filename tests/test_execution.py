from unittest.mock import Mock

import pytest

from fourfold.execution import (
    get_checkpoint_root,
    repartition_by_size,
    run_concurrently,
    new_scratch_path,
    compute_num_tasks,
)
from fourfold.sources.tables import write_result


def create_mock_session(master, checkpoint_dir=None, cores=8):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext = Mock(master=master, defaultParallelism=cores)
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_checkpoint_root(create_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(create_mock_session("yarn"))


def test_local_session_falls_back_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = create_mock_session("local[2]")
    root = get_checkpoint_root(session)
    assert root.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(root)


@pytest.mark.parametrize(("rows", "tasks"), [(0, 2), (50, 5), (500, 8), (10**9, 10**7)])
def test_task_count_scales_with_rows_beyond_core_count(rows, tasks):
    assert (
        compute_num_tasks(
            create_mock_session("yarn"), rows, least_rows=10, most_rows=100
        )
        == tasks
    )


def test_run_concurrently_preserves_input_order(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2], 1) == [
        3,
        1,
        2,
    ]


def test_partition_count_scales_with_scan_size(spark, tmp_path):
    df = write_result(
        spark.range(20_000).selectExpr("xxhash64(id) AS id"), f"{tmp_path}/ids"
    )
    assert repartition_by_size(df, 1000, "id").rdd.getNumPartitions() >= 160
