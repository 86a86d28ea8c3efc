import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fourfold.operators.blocks import Axis
from fourfold.operators.coclustering import refine_clusters
from fourfold.operators.packed_clusters import attach_packed_clusters, add_positions
from fourfold.operators.rating_matrix import ClusterAssignment, RatingMatrix
from tests.support import get_executed_plan, collect_sorted_rows
from tests.test_coclustering import (
    cocluster_by_brute_force,
    create_cluster_dfs,
    collect_labels,
    create_ratings_df,
)


@pytest.mark.parametrize("n_clusters", [1, 15, 20])
def test_packed_clusters_round_trip_across_pages_and_partitions(spark, n_clusters):
    positions = add_positions(spark.range(40_000), 2)
    assignments = positions.withColumn("own", expr("nullif(int(id % 23) - 1, 3)"))
    actual = attach_packed_clusters(positions, assignments, "own", n_clusters)
    valid_labels = set(range(n_clusters)) - {3}
    expected = [(i, i % 23 - 1) for i in range(40_000) if i % 23 - 1 in valid_labels]
    assert collect_sorted_rows(actual, "id", "own") == expected


def test_reassignment_broadcasts_only_pages_when_table_is_too_large_to_rebroadcast(
    spark, broadcast_budget, monkeypatch
):
    monkeypatch.setattr("fourfold.operators.rating_matrix.MOST_ROWS_PER_TASK", 500)
    broadcast_budget(10_000)
    rows = np.random.default_rng(3).integers(0, 60, (2400, 3))
    rows[::3, 0] = rows[1::3, 1] = 0
    labels = [[user % 3 for user in range(60)], [item % 4 for item in range(60)]]
    initial_clusters = create_cluster_dfs(spark, *labels)
    with RatingMatrix(create_ratings_df(spark, rows)) as matrix:
        model = refine_clusters(matrix, initial_clusters, (3, 4), iterations=2)
        assignments = {
            axis: ClusterAssignment(table, 60)
            for axis, table in initial_clusters.items()
        }
        plan = get_executed_plan(matrix.profiles(Axis.USER, assignments)).split(
            "InMemoryRelation"
        )[0]
    assert collect_labels(model.clusters) == cocluster_by_brute_force(
        rows, labels, (3, 4), 2
    )
    assert re.findall(r"BroadcastHashJoin \[(\w+)#", plan) == ["page"]
    assert "Exchange hashpartitioning" not in plan


def test_only_one_stage_per_reassignment_runs_a_task_per_partition(
    spark, broadcast_budget, monkeypatch
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    monkeypatch.setattr("fourfold.operators.rating_matrix.MOST_ROWS_PER_TASK", 100)
    broadcast_budget(10_000)
    rows = np.random.default_rng(3).integers(
        0, 60, (300 * max(8, sc.defaultParallelism), 3)
    )
    labels = [[user % 3 for user in range(60)], [item % 4 for item in range(60)]]
    with RatingMatrix(create_ratings_df(spark, rows)) as matrix:
        prior_job_ids = set(tracker.getJobIdsForGroup())
        model = refine_clusters(
            matrix, create_cluster_dfs(spark, *labels), (3, 4), iterations=1
        )
    assert collect_labels(model.clusters) == cocluster_by_brute_force(
        rows, labels, (3, 4), 1
    )
    job_ids = set(tracker.getJobIdsForGroup()) - prior_job_ids
    stages = {
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        sum(stage.numCompletedTasks >= matrix.partitions for stage in stages if stage)
        == 2
    )
