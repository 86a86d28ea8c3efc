import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from fourfold.execution import create_small_df
from fourfold.jobs.coclustering import (
    add_new_entities,
    cocluster_files,
    load_model,
    save_model,
)
from fourfold.operators import coclustering
from fourfold.operators.block_scoring import recommend
from fourfold.operators.blocks import (
    Axis,
    Blocks,
    attach_clusters,
    init_clusters,
    reassign_clusters,
)
from fourfold.operators.coclustering import cocluster, refine_clusters
from fourfold.operators.rating_matrix import ClusterAssignment, RatingMatrix
from fourfold.sources.tables import write_result
from tests.support import get_executed_plan, collect_sorted_rows, write_files

SAMPLE_RATINGS = [[5, 4, 1, 1], [4, 5, 2, 1], [1, 2, 5, 4], [1, 1, 4, 5]]
SAMPLE_RATING_ROWS = [
    (*index, score) for index, score in np.ndenumerate(SAMPLE_RATINGS)
]


def create_ratings_df(spark, rows):
    typed_rows = [(int(user), int(item), float(score)) for user, item, score in rows]
    return create_small_df(
        spark, typed_rows, "user_id bigint, item_id bigint, score double"
    )


def create_cluster_dfs(spark, *labels):
    return {
        axis: create_small_df(
            spark, list(enumerate(axis_labels)), f"{axis.id} bigint, {axis.cluster} int"
        )
        for axis, axis_labels in zip(Axis, labels, strict=True)
    }


def collect_labels(clusters):
    return [
        [label for _, label in collect_sorted_rows(clusters[a], a.id, a.cluster)]
        for a in Axis
    ]


def cocluster_by_brute_force(rows, labels, shape, iterations):
    ids, scores = rows[:, :2].T, rows[:, 2]
    labels = [np.array(axis_labels) for axis_labels in labels]
    for axis in [0, 1] * iterations:
        block_ids = labels[0][ids[0]], labels[1][ids[1]]
        means = np.zeros(shape)
        for block in set(zip(*block_ids, strict=True)):
            means[block] = scores[
                (block_ids[0] == block[0]) & (block_ids[1] == block[1])
            ].mean()
        for entity in set(ids[axis]):
            mask = ids[axis] == entity
            predictions = (means.T if axis else means)[:, block_ids[1 - axis][mask]]
            errors = ((scores[mask] - predictions) ** 2).sum(axis=1)
            labels[axis][entity] = np.argmax(
                errors <= errors.min() + 1e-9 * (1 + errors.min())
            )
    return [axis_labels.tolist() for axis_labels in labels]


@pytest.fixture
def skewed_rows():
    """User 0 has a third of the ratings, and item 0 another third."""
    rng = np.random.default_rng(3)
    rows = np.column_stack([rng.integers(0, 60, (2400, 2)), rng.integers(1, 60, 2400)])
    rows[::3, 0] = rows[1::3, 1] = 0
    return rows


@pytest.fixture
def many_partitions(monkeypatch):
    monkeypatch.setattr("fourfold.operators.rating_matrix.MOST_ROWS_PER_TASK", 250)


@pytest.fixture(scope="module")
def taste_model(spark):
    with RatingMatrix(create_ratings_df(spark, SAMPLE_RATING_ROWS)) as matrix:
        return refine_clusters(
            matrix, create_cluster_dfs(spark, [0, 0, 0, 1], [0, 0, 0, 1]), (2, 2)
        )


def test_worked_example_converges_to_two_clusters_per_axis(taste_model):
    assert collect_labels(taste_model.clusters) == [[0, 0, 1, 1], [0, 0, 1, 1]]
    assert taste_model.blocks.means.tolist() == [[4.5, 1.25], [1.25, 4.5]]
    errors = [step.sq_error for step in taste_model.trace]
    assert errors == pytest.approx([320 / 9, 88 / 3] + [3.5] * 19)
    assert [step.n_moved for step in taste_model.trace] == [0, 1, 1] + [0] * 18


@pytest.mark.parametrize("offset", [0, 10**9])
def test_squared_error_is_stable_under_large_score_offset(spark, offset):
    ratings = create_ratings_df(
        spark,
        [(user, item, score + offset) for user, item, score in SAMPLE_RATING_ROWS],
    )
    single_block = create_cluster_dfs(spark, [0] * 4, [0] * 4)
    with RatingMatrix(ratings) as matrix:
        model = refine_clusters(matrix, single_block, (1, 1), iterations=1)
    assert [step.sq_error for step in model.trace] == pytest.approx([45.75] * 3)
    reassignments = reassign_clusters(
        attach_clusters(ratings, single_block), Axis.USER, (1, 1)
    )
    assert reassignments.agg(F.sum("new_error")).first()[0] == pytest.approx(45.75)


def test_training_tolerates_cache_eviction(spark, monkeypatch):
    def clear_cache_and_reassign(*args, best_clusters=coclustering.best_clusters):
        spark.catalog.clearCache()
        return best_clusters(*args)

    monkeypatch.setattr(coclustering, "best_clusters", clear_cache_and_reassign)
    with RatingMatrix(create_ratings_df(spark, SAMPLE_RATING_ROWS)) as matrix:
        model = refine_clusters(
            matrix,
            create_cluster_dfs(spark, [0, 0, 0, 1], [0, 0, 0, 1]),
            (2, 2),
            iterations=1,
        )
    assert collect_labels(model.clusters) == [[0, 0, 1, 1], [0, 0, 1, 1]]


def test_ties_resolve_to_lowest_cluster_id(spark):
    constant_ratings = [(user, item, 0.1) for user, item, _ in SAMPLE_RATING_ROWS]
    with RatingMatrix(create_ratings_df(spark, constant_ratings)) as matrix:
        model = refine_clusters(
            matrix,
            create_cluster_dfs(spark, [0, 1, 2, 2], [2, 1, 0, 0]),
            (3, 3),
            iterations=1,
        )
    assert collect_labels(model.clusters) == [[0] * 4, [0] * 4]
    assert model.trace[-1].empty_blocks == 8


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("budget", [10**6, 0], ids=["broadcast", "co-partitioned"])
def test_matches_brute_force_when_ids_span_partitions(
    spark, skewed_rows, broadcast_budget, budget
):
    broadcast_budget(budget)
    initial_labels = [
        [user % 3 for user in range(60)],
        [item % 4 for item in range(60)],
    ]
    with RatingMatrix(create_ratings_df(spark, skewed_rows)) as matrix:
        model = refine_clusters(
            matrix, create_cluster_dfs(spark, *initial_labels), (3, 4), iterations=2
        )
    assert collect_labels(model.clusters) == cocluster_by_brute_force(
        skewed_rows, initial_labels, (3, 4), 2
    )
    errors = [step.sq_error for step in model.trace]
    assert errors == sorted(errors, reverse=True)


@pytest.mark.usefixtures("many_partitions")
def test_hot_user_spans_partitions_without_shuffling_ratings(spark, skewed_rows):
    initial_clusters = create_cluster_dfs(spark, [0] * 60, [0] * 60)
    assignments = {
        axis: ClusterAssignment(table, 60) for axis, table in initial_clusters.items()
    }
    with RatingMatrix(create_ratings_df(spark, skewed_rows)) as matrix:
        user_partitions = matrix.profiles(Axis.USER, assignments).select(
            "user_id", spark_partition_id()
        )
        assert (
            len(
                {
                    partition
                    for user, partition in user_partitions.collect()
                    if user == 0
                }
            )
            > 1
        )
        plan = get_executed_plan(matrix.profiles(Axis.USER, assignments))
    assert "Exchange hashpartitioning" not in plan.split("InMemoryRelation")[0]


@pytest.mark.usefixtures("many_partitions")
def test_shuffles_only_partial_sums_above_broadcast_threshold(
    spark, skewed_rows, broadcast_budget
):
    broadcast_budget(0)
    initial_clusters = create_cluster_dfs(spark, [0] * 60, [0] * 60)
    assignments = {
        axis: ClusterAssignment(table, 60) for axis, table in initial_clusters.items()
    }
    with RatingMatrix(create_ratings_df(spark, skewed_rows)) as matrix:
        matrix.profiles(Axis.USER, assignments).collect()
        plan = get_executed_plan(matrix.profiles(Axis.USER, assignments))
    downstream, upstream = plan.split("InMemoryRelation")[0].split("partial_sum(n", 1)
    assert "Exchange hashpartitioning" in downstream and "Exchange" not in upstream


@pytest.mark.usefixtures("all_partitions")
def test_salted_joins_share_a_single_scan(
    spark, skewed_rows, broadcast_budget, tmp_path
):
    ratings = write_result(create_ratings_df(spark, skewed_rows), f"{tmp_path}/ratings")
    clusters = create_cluster_dfs(spark, range(60), range(59))
    expected = collect_sorted_rows(attach_clusters(ratings, clusters))
    broadcast_budget(0)
    clustered_ratings = attach_clusters(ratings, clusters)
    plan = get_executed_plan(clustered_ratings)
    assert (
        collect_sorted_rows(clustered_ratings) == expected
        and plan.count("FileScan") == 1
    )
    assert re.findall(r"SortMergeJoin \[(\w+)#\w+, _salt", plan) == [
        "item_id",
        "user_id",
    ]
    item_partitions = clustered_ratings.select(
        "item_id", spark_partition_id()
    ).collect()
    assert len({partition for item, partition in item_partitions if item == 0}) > 2


@pytest.mark.parametrize(
    "users", [[0, 0, 1], [0, 0, 1, 2]], ids=["missing", "off the grid"]
)
def test_rejects_invalid_initial_clusters(spark, users):
    with RatingMatrix(
        create_ratings_df(spark, SAMPLE_RATING_ROWS)
    ) as matrix, pytest.raises(ValueError):
        refine_clusters(matrix, create_cluster_dfs(spark, users, [0, 0, 1, 1]), (2, 2))


def test_random_init_is_uniform_and_depends_on_seed_and_axis(spark):
    entities = spark.range(4000).selectExpr(
        "explode(array('user', 'item')) AS axis", "id"
    )
    baseline, repartitioned, reseeded = (
        np.array(
            [row[2] for row in collect_sorted_rows(init_clusters(table, seed=seed))]
        ).reshape(2, -1)
        for table, seed in ((entities, 1), (entities.repartition(3), 1), (entities, 2))
    )
    assert (baseline == repartitioned).all()
    assert (baseline == reseeded).mean() < 0.1 and (
        baseline[0] == baseline[1]
    ).mean() < 0.1
    assert np.abs(np.bincount(baseline[0], minlength=20) - 200).max() < 60


def test_interrupted_job_resumes_with_same_result(
    spark, skewed_rows, tmp_path, monkeypatch
):
    text = "".join(f"{user}::{item}::{score}\n" for user, item, score in skewed_rows)
    input_dir = write_files(tmp_path / "in", {"ratings.txt": text})
    output_dir = f"{tmp_path}/out"
    best_clusters = coclustering.best_clusters
    called_axes = []

    def fail_on_fourth_call(*args):
        called_axes.append(args[1])
        if len(called_axes) == 4:
            raise InterruptedError
        return best_clusters(*args)

    monkeypatch.setattr(coclustering, "best_clusters", fail_on_fourth_call)
    with pytest.raises(InterruptedError):
        cocluster_files(spark, input_dir, output_dir, (3, 4), iterations=2)
    cocluster_files(spark, input_dir, output_dir, (3, 4), iterations=2)
    assert called_axes[4:] == [Axis.USER, Axis.ITEM]

    expected_model = cocluster(
        create_ratings_df(spark, skewed_rows), (3, 4), iterations=2
    )
    clusters, blocks = load_model(spark, output_dir)
    assert collect_labels(clusters) == collect_labels(expected_model.clusters)
    assert (blocks.means == expected_model.blocks.means).all()
    with pytest.raises(ValueError, match="Choose a new folder"):
        cocluster_files(spark, input_dir, output_dir, (3, 4), iterations=2, seed=1)


def test_new_entities_are_added_once_and_not_used_to_assign_others(
    spark, taste_model, tmp_path
):
    save_model(taste_model, str(tmp_path))
    ratings = create_ratings_df(
        spark, [*SAMPLE_RATING_ROWS, (4, 2, 5), (0, 4, 5), (5, 4, 1)]
    )
    for _ in range(2):
        assignments = add_new_entities(ratings, str(tmp_path))
        assert collect_sorted_rows(assignments, "axis", "id", "new_cluster") == [
            ("item", 4, 0),
            ("user", 4, 1),
        ]
        clusters, _ = load_model(spark, str(tmp_path))
        assert collect_labels(clusters) == [[0, 0, 1, 1, 1], [0, 0, 1, 1, 0]]


def test_adding_new_entities_preserves_stored_schema(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"r.txt": "1::1::5\n"})
    output_dir = f"{tmp_path}/out"
    model = cocluster_files(spark, input_dir, output_dir, (1, 1), iterations=1)
    add_new_entities(create_ratings_df(spark, [(2, 1, 4), (1, 2, 3)]), output_dir)
    for axis, table in load_model(spark, output_dir)[0].items():
        assert collect_sorted_rows(table, axis.id, "start_cluster") == [
            (1, 0),
            (2, None),
        ]
        for path in table.inputFiles():
            assert (
                spark.read.parquet(path).dtypes
                == table.dtypes
                == model.clusters[axis].dtypes
            )


@pytest.mark.parametrize(("top", "budget"), [(10, 10**6), (70, 10**6), (10, 200)])
def test_recommendations_match_brute_force_for_heavy_raters(
    spark, broadcast_budget, top, budget
):
    rng = np.random.default_rng(5)
    is_rated = (
        rng.random((8, 300)) < np.array([[0, 0.1, 0.5, 0.85, 0.9, 0.97, 0.99, 1]]).T
    )
    user_labels = (np.arange(8) % 2).tolist()
    item_labels = rng.integers(0, 3, 300).tolist()
    blocks = Blocks(
        np.array([[1, 1, 1], [1, 0, 1]]), np.array([[2.0, 4.0, 4.0], [-1.0, 0, 3.0]])
    )
    clusters = create_cluster_dfs(spark, user_labels, item_labels)
    clusters[Axis.ITEM] = clusters[Axis.ITEM].withColumn("n", col("item_id") % 7)

    expected = []
    for user, cluster in enumerate(user_labels):
        candidates = np.flatnonzero(
            ~is_rated[user] & (blocks.n[cluster, item_labels] > 0)
        )
        ranked = sorted(
            (-blocks.means[cluster, item_labels[item]], -(item % 7), item)
            for item in candidates
        )
        for rank, (negated_score, _, item) in enumerate(ranked[:top], start=1):
            expected.append((user, rank, item, -negated_score))
    broadcast_budget(budget)
    ratings = create_ratings_df(
        spark, [(*pair, 3) for pair in np.argwhere(is_rated)] * 2
    )
    assert collect_sorted_rows(recommend(ratings, clusters, blocks, top)) == expected


def test_reassignment_partition_count_scales_with_ratings(
    spark, skewed_rows, monkeypatch
):
    clusters = create_cluster_dfs(spark, *[[i % 3 for i in range(60)]] * 2)
    clustered_ratings = attach_clusters(create_ratings_df(spark, skewed_rows), clusters)
    expected = collect_sorted_rows(
        reassign_clusters(clustered_ratings, Axis.USER, (3, 3))
    )
    monkeypatch.setattr("fourfold.operators.blocks.MOST_RATINGS_PER_TASK", 200)
    reassignments = reassign_clusters(clustered_ratings, Axis.USER, (3, 3))
    assert reassignments.rdd.getNumPartitions() == 12
    assert collect_sorted_rows(reassignments) == [
        pytest.approx(row) for row in expected
    ]
