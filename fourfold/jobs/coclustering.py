"""Train, compare, save and extend co-clustering models.

A saved model is a directory with three tables: ``user_clusters``, ``item_clusters`` and
``block_means``. In the first two, ``trained`` is false for ids that were added after training, and
``start_cluster`` is null unless the id's cluster was randomly initialized.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fourfold.execution import checkpoint_df, run_concurrently
from fourfold.operators.block_scoring import assign_new_entities
from fourfold.operators.blocks import (
    DEFAULT_SHAPE,
    Axis,
    Blocks,
    Clusters,
    Shape,
    random_cluster,
)
from fourfold.operators.coclustering import (
    DEFAULT_ITERATIONS,
    Coclustering,
    init_random_clusters,
    refine_clusters,
)
from fourfold.operators.rating_matrix import RatingMatrix
from fourfold.sources.feeds import parse_ratings, quarantine_bad_lines
from fourfold.sources.folders import bind_folder_to_settings
from fourfold.sources.tables import append_rows, load_or_build_table
from fourfold.sources.text_files import Paths, fingerprint_input, read_lines


def cocluster_files(
    spark: SparkSession,
    input_paths: Paths,
    output: str,
    shape: Shape = DEFAULT_SHAPE,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = 42,
    strict: bool = False,
) -> Coclustering:
    """Co-cluster ``user::item::score`` files with random initialization and save to ``output``.

    Invalid lines are written to ``<output>/quarantine``. Rerunning with the same arguments resumes
    from the last completed iteration.
    """
    run_config = {"shape": shape, "iterations": iterations, "seed": seed}
    bind_folder_to_settings(
        spark, output, {"input": fingerprint_input(spark, input_paths), **run_config}
    )
    parsed = parse_ratings(read_lines(spark, input_paths))
    with RatingMatrix(
        quarantine_bad_lines(parsed, f"{output}/quarantine", strict)
    ) as matrix:
        model = _train_from_random_init(
            matrix, shape, iterations, seed, f"{output}/progress"
        )
    return save_model(model, output)


def _train_from_random_init(
    matrix: RatingMatrix,
    shape: Shape,
    iterations: int,
    seed: int,
    progress_path: str | None = None,
) -> Coclustering:
    """Train a model and record each id's initial random assignment in ``start_cluster``."""
    model = refine_clusters(
        matrix,
        init_random_clusters(matrix, shape, seed),
        shape,
        iterations,
        progress_path,
    )
    clusters = {
        axis: df.withColumn("start_cluster", random_cluster(axis.id, axis, shape, seed))
        for axis, df in model.clusters.items()
    }
    return replace(model, clusters=clusters)


def train_with_restarts(
    matrix: RatingMatrix,
    output: str,
    seeds: Sequence[int] = (42, 43, 44),
    shape: Shape = DEFAULT_SHAPE,
    iterations: int = DEFAULT_ITERATIONS,
) -> tuple[list[Coclustering], int]:
    """Train with random restarts, since a single run may converge to a poor local optimum.

    The model with the lowest RMSE (the first, if tied) is saved to ``output``. Returns all models
    and the index of the best one.
    """
    models = run_concurrently(
        matrix.spark,
        lambda seed: _train_from_random_init(matrix, shape, iterations, seed),
        seeds,
        matrix.partitions,
    )
    best_idx = min(range(len(models)), key=lambda i: models[i].trace[-1].rmse or 0.0)
    save_model(models[best_idx], output)
    return models, best_idx


def compare_shapes(
    matrix: RatingMatrix,
    initial_clusters: Clusters,
    shapes: Sequence[Shape],
    iterations: int = DEFAULT_ITERATIONS,
) -> list[Coclustering]:
    """Train one model per grid shape, starting from ``initial_clusters`` modulo that shape."""

    def train(shape: Shape) -> Coclustering:
        remapped_clusters = {
            axis: initial_clusters[axis].withColumn(
                axis.cluster, col(axis.cluster) % n_clusters
            )
            for axis, n_clusters in zip(Axis, shape, strict=True)
        }
        return refine_clusters(matrix, remapped_clusters, shape, iterations)

    return run_concurrently(matrix.spark, train, shapes, matrix.partitions)


def save_model(model: Coclustering, path: str) -> Coclustering:
    """Write the model's three tables and return a copy backed by the saved cluster tables."""
    spark = model.clusters[Axis.USER].sparkSession
    load_or_build_table(
        spark, f"{path}/block_means", lambda: model.blocks.to_frame(spark).coalesce(1)
    )

    def save_clusters(axis: Axis) -> DataFrame:
        df = _to_cluster_schema(
            model.clusters[axis].withColumn("trained", lit(True)), axis
        )
        return load_or_build_table(spark, _cluster_path(path, axis), lambda: df)

    return replace(model, clusters={axis: save_clusters(axis) for axis in Axis})


def load_model(spark: SparkSession, path: str) -> tuple[Clusters, Blocks]:
    """Load the cluster tables and blocks of a saved model."""
    block_means = spark.read.parquet(f"{path}/block_means")
    shape = tuple(
        block_means.selectExpr("max(user_cluster) + 1", "max(item_cluster) + 1").first()
    )
    clusters = {
        axis: spark.read.schema(_cluster_schema(axis)).parquet(
            _cluster_path(path, axis)
        )
        for axis in Axis
    }
    return clusters, Blocks.from_frame(block_means, shape)


def add_new_entities(ratings: DataFrame, model_path: str) -> DataFrame:
    """Assign clusters to ids unseen in training, append them to the saved model and return them.

    This is idempotent: assignments depend only on trained ids and existing rows are never updated.
    """
    saved_clusters, blocks = load_model(ratings.sparkSession, model_path)
    trained_clusters = {
        axis: df.filter("trained") for axis, df in saved_clusters.items()
    }
    assignments = checkpoint_df(assign_new_entities(ratings, trained_clusters, blocks))
    for axis in Axis:
        axis_assignments = assignments.filter(col("axis") == axis.value).selectExpr(
            f"id AS {axis.id}",
            f"new_cluster AS {axis.cluster}",
            "n",
            "mean",
            "false AS trained",
        )
        new_rows = _to_cluster_schema(
            axis_assignments.join(saved_clusters[axis], axis.id, "left_anti"), axis
        )
        append_rows(new_rows, _cluster_path(model_path, axis))
    return assignments


def _cluster_path(model_path: str, axis: Axis) -> str:
    return f"{model_path}/{axis.value}_clusters"


def _cluster_schema(axis: Axis) -> str:
    return (
        f"{axis.id} bigint, {axis.cluster} int, n bigint, mean double, start_cluster int, "
        "trained boolean"
    )


def _to_cluster_schema(df: DataFrame, axis: Axis) -> DataFrame:
    return df.to(StructType.fromDDL(_cluster_schema(axis)))
