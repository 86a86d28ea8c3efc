"""Queries that co-cluster users and items.

Queries that read their initial clusters from ``user_starts`` and ``item_starts`` use only the
ratings whose user and item both appear in those tables.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fourfold.execution import new_scratch_path, create_small_df
from fourfold.jobs import coclustering as jobs
from fourfold.operators import block_scoring, blocks, estimates
from fourfold.operators.blocks import Axis, Clusters
from fourfold.operators.coclustering import (
    DEFAULT_ITERATIONS,
    Coclustering,
    refine_clusters,
)
from fourfold.operators.rating_matrix import RatingMatrix
from fourfold.plans.staging import stage_text_files, replay_rows
from fourfold.sources.tables import load_table
from fourfold.streaming.block_means import current_block_means, start_block_means

SWEEP_SHAPES = ((2, 2), (5, 10), (10, 5), (20, 20))
# Ratings at or after this timestamp (UTC) are held out as the test set.
HOLDOUT_START = "2024-11-01 00:00:00"


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_valid_ratings(load_table(spark, data_dir, "ratings"))


def _load_initial_clusters(spark: SparkSession, data_dir: str) -> Clusters:
    return {axis: load_table(spark, data_dir, f"{axis.value}_starts") for axis in Axis}


def _train_model(ratings: DataFrame, initial_clusters: Clusters) -> Coclustering:
    with RatingMatrix(blocks.attach_clusters(ratings, initial_clusters)) as matrix:
        return refine_clusters(matrix, initial_clusters)


def _model_to_df(
    spark: SparkSession, model: Coclustering, *extra_cols: str
) -> DataFrame:
    """Union a model's users, items and blocks into one DataFrame with a ``kind`` discriminator."""
    block_id = f"bigint({model.blocks.n.shape[1]} * user_cluster + item_cluster) AS id"
    model_df = model.blocks.to_frame(spark).selectExpr("'block' AS kind", block_id, "*")
    for axis, table in model.clusters.items():
        assignments = table.selectExpr(
            f"'{axis.value}' AS kind", f"{axis.id} AS id", "*"
        )
        model_df = model_df.unionByName(assignments, allowMissingColumns=True)
    return model_df.select("kind", "id", *extra_cols, *blocks.BLOCK_KEYS, "n", "mean")


def cocluster_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a randomly initialized 20 by 20 model on the rating files."""
    model = jobs.cocluster_files(
        spark, *stage_text_files(spark, data_dir, "rating_lines")
    )
    return _model_to_df(spark, model, "start_cluster")


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct user and item with its rating count."""
    return blocks.distinct_entities(_load_ratings(spark, data_dir))


def init_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a seeded random initial cluster to each user and item."""
    return blocks.init_clusters(distinct_entities(spark, data_dir).drop("n"))


def attach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to the saved clusters of its user and item."""
    ratings = _load_ratings(spark, data_dir).drop("rated_at")
    return blocks.attach_clusters(ratings, _load_initial_clusters(spark, data_dir))


def block_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean score for each of the 400 blocks of the saved clusters."""
    return blocks.block_means(attach_clusters(spark, data_dir)).to_frame(spark)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's scores by item cluster, and each item's scores by user cluster."""
    unpivoted = attach_clusters(spark, data_dir).selectExpr(
        "stack(2, 'user', user_id, item_cluster, 'item', item_id, user_cluster)"
        " AS (axis, id, other_cluster)",
        "score",
    )
    return blocks.cluster_profiles(unpivoted, ["axis", "id", "other_cluster"]).drop(
        "ss"
    )


def assign_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one user reassignment step from the saved clusters, reporting old and new errors."""
    return blocks.reassign_clusters(attach_clusters(spark, data_dir), Axis.USER)


def assign_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one item reassignment step from the saved clusters, reporting old and new errors."""
    return blocks.reassign_clusters(attach_clusters(spark, data_dir), Axis.ITEM)


def cocluster_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for ten iterations from the saved clusters, stopping halfway and then resuming."""
    initial_clusters = _load_initial_clusters(spark, data_dir)
    model_path = new_scratch_path(spark, "cocluster-model")
    with RatingMatrix(attach_clusters(spark, data_dir)) as matrix:
        for iterations in (DEFAULT_ITERATIONS // 2, DEFAULT_ITERATIONS):
            model = refine_clusters(
                matrix,
                initial_clusters,
                iterations=iterations,
                progress_path=f"{model_path}/progress",
            )
    return _model_to_df(spark, jobs.save_model(model, model_path))


def cocluster_error_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fit metrics for the saved clusters and after each of the twenty reassignment steps."""
    model = _train_model(
        _load_ratings(spark, data_dir), _load_initial_clusters(spark, data_dir)
    )
    return create_small_df(
        spark,
        [(step, *metrics) for step, metrics in enumerate(model.trace)],
        "half_round int, n_moved bigint, sq_error double, rmse double, empty_blocks int",
    )


def cocluster_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final RMSE and non-empty cluster counts across four grid shapes."""
    with RatingMatrix(attach_clusters(spark, data_dir)) as matrix:
        models = jobs.compare_shapes(
            matrix, _load_initial_clusters(spark, data_dir), SWEEP_SHAPES
        )
    return create_small_df(
        spark,
        [
            (
                *shape,
                matrix.n_ratings,
                model.trace[-1].rmse,
                *model.blocks.used_clusters,
            )
            for shape, model in zip(SWEEP_SHAPES, models, strict=True)
        ],
        "user_clusters int, item_clusters int, n bigint, rmse double, "
        "used_user_clusters int, used_item_clusters int",
    )


def cocluster_best_of_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial and final clusters of three random restarts, flagging the best run."""
    with RatingMatrix(_load_ratings(spark, data_dir)) as matrix:
        models, best_run_no = jobs.train_with_restarts(
            matrix, new_scratch_path(spark, "cocluster-model")
        )
    assignment_dfs = (
        table.select(
            lit(run_no).alias("run_no"),
            lit(axis.value).alias("axis"),
            col(axis.id).alias("id"),
            "start_cluster",
            col(axis.cluster).alias("final_cluster"),
            lit(model.trace[-1].rmse).cast("double").alias("rmse"),
            lit(run_no == best_run_no).alias("is_best"),
        )
        for run_no, model in enumerate(models)
        for axis, table in model.clusters.items()
    )
    return reduce(DataFrame.union, assignment_dfs)


def cocluster_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings before ``HOLDOUT_START`` and compute the prediction error on later ones."""
    ratings = _load_ratings(spark, data_dir)
    is_train = expr(f"rated_at < TIMESTAMP_NTZ '{HOLDOUT_START}'")
    model = _train_model(
        ratings.filter(is_train), _load_initial_clusters(spark, data_dir)
    )
    return block_scoring.prediction_error(
        ratings.filter(~is_train), model.clusters, model.blocks
    )


def cocluster_place_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add users and items unseen in training to the model and return their cluster assignments."""
    ratings = _load_ratings(spark, data_dir)
    model_path = new_scratch_path(spark, "cocluster-model")
    jobs.save_model(
        _train_model(ratings, _load_initial_clusters(spark, data_dir)), model_path
    )
    return jobs.add_new_entities(ratings, model_path).drop("mean")


def cocluster_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's top ten unrated items by predicted score."""
    ratings = _load_ratings(spark, data_dir)
    model = _train_model(ratings, _load_initial_clusters(spark, data_dir))
    return block_scoring.recommend(ratings, model.clusters, model.blocks)


def stream_block_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute block means and squared errors for the saved clusters from a stream of ratings."""
    start_query = partial(
        start_block_means, clusters=_load_initial_clusters(spark, data_dir)
    )
    return current_block_means(
        spark, replay_rows(spark, data_dir, "ratings", start_query)
    )


def approx_rating_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users, items and non-empty cells in the rating matrix."""
    return estimates.estimate_rating_sizes(load_table(spark, data_dir, "ratings"))
