"""Core operations for co-clustering a sparse rating matrix.

User and item clusters divide the matrix into a grid of blocks. Each block predicts the mean of
its observed scores; unrated pairs are treated as missing, not as zeros.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, when

from fourfold.execution import (
    checkpoint_df,
    create_small_df,
    materialize_parquet,
    compute_num_tasks,
)
from fourfold.functions.draws import uniform_integer
from fourfold.functions.numbers import all_not_null, double_array_literal, is_finite
from fourfold.operators.lookup import (
    compute_salt_counts,
    fits_broadcast,
    salt_skewed_keys,
    salted_join,
)
from fourfold.operators.moments import weighted_ss_sql

Shape = tuple[int, int]

BLOCK_KEYS = ["user_cluster", "item_cluster"]

# Number of user clusters and number of item clusters.
DEFAULT_SHAPE: Shape = (20, 20)

# Errors within this tolerance of the minimum, relative to 1 + minimum, count as ties. This keeps
# Spark's floating-point summation order from affecting cluster assignments.
TIE_TOLERANCE = 1e-9

# Bounds on the ratings each task aggregates into profiles in a single reassignment step.
MIN_RATINGS_PER_TASK = 50_000
MOST_RATINGS_PER_TASK = 500_000


class Axis(Enum):
    """An axis of the rating matrix and its column names."""

    USER = "user"
    ITEM = "item"

    @property
    def id(self) -> str:
        return f"{self.value}_id"

    @property
    def cluster(self) -> str:
        return f"{self.value}_cluster"

    @property
    def other(self) -> "Axis":
        return Axis.ITEM if self is Axis.USER else Axis.USER


# An id-to-cluster assignment table for each axis.
Clusters = dict[Axis, DataFrame]


@dataclass(frozen=True)
class Blocks:
    """Score count and mean for each block. Empty blocks have a mean of 0.

    The size depends only on the grid shape, not on the number of ratings. Instances computed from
    ratings also have ``sq_error``, the sum of squared deviations of scores from their block mean.
    """

    n: np.ndarray
    means: np.ndarray
    sq_error: float | None = None

    @classmethod
    def from_frame(cls, df: DataFrame, shape: Shape) -> "Blocks":
        """Read one row per block of ``user_cluster``, ``item_cluster``, ``n`` and ``mean``."""
        return cls(
            *_to_block_matrices(df.select(*BLOCK_KEYS, "n", "mean").collect(), shape)
        )

    @classmethod
    def from_sums(cls, sums: DataFrame, shape: Shape) -> "Blocks":
        """Aggregate rows of ``user_cluster``, ``item_cluster``, ``n``, ``total`` and ``ss``."""
        block_stats = sums.groupBy(*BLOCK_KEYS).agg(
            expr("sum(n) AS n"),
            expr("sum(total) / sum(n) AS mean"),
            expr(f"sum(ss) + {weighted_ss_sql('total')} AS ss"),
        )
        rows = block_stats.collect()
        return cls(*_to_block_matrices(rows, shape), math.fsum(row.ss for row in rows))

    @property
    def overall_mean(self) -> float | None:
        return float(np.average(self.means, weights=self.n)) if self.n.any() else None

    @property
    def used_clusters(self) -> Shape:
        """The number of user clusters and of item clusters with at least one rating."""
        return int(self.n.any(axis=1).sum()), int(self.n.any(axis=0).sum())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per block, including empty blocks."""
        rows = [
            (*idx, int(self.n[idx]), float(self.means[idx]))
            for idx in np.ndindex(self.n.shape)
        ]
        return create_small_df(
            spark, rows, "user_cluster int, item_cluster int, n bigint, mean double"
        )


def _to_block_matrices(rows: list[Row], shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(shape, np.int64)
    means = np.zeros(shape)
    for row in rows:
        idx = row.user_cluster, row.item_cluster
        if not all(
            0 <= cluster < size for cluster, size in zip(idx, shape, strict=True)
        ):
            raise ValueError(f"The block {idx} lies outside a grid of {shape}.")
        counts[idx], means[idx] = row.n, row.mean
    return counts, means


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep ratings with non-null ids and a finite score. Duplicates are preserved."""
    return ratings.filter(all_not_null("user_id", "item_id") & is_finite("score"))


def distinct_entities(ratings: DataFrame) -> DataFrame:
    """Return each user and item as ``axis`` and ``id`` with its row count ``n``, in one pass."""
    entities = ratings.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (axis, id)"
    )
    return entities.groupBy("axis", "id").agg(count("*").alias("n"))


def random_cluster(id_col: str, axis: Axis, shape: Shape, seed: int) -> Column:
    """Return a uniformly random cluster on ``axis`` that depends only on the id and the seed."""
    stream, n_clusters = ("row", shape[0]) if axis is Axis.USER else ("col", shape[1])
    return uniform_integer(id_col, n_clusters, seed, stream)


def init_clusters(
    entities: DataFrame, shape: Shape = DEFAULT_SHAPE, seed: int = 42
) -> DataFrame:
    """Add a seeded random ``start_cluster`` for each ``axis`` and ``id``."""
    cluster_exprs = (
        when(col("axis") == axis.value, random_cluster("id", axis, shape, seed))
        for axis in Axis
    )
    return entities.withColumn("start_cluster", coalesce(*cluster_exprs))


def oversized_axes(clusters: Clusters) -> list[Axis]:
    """Return the axes whose assignment tables are too large to broadcast."""
    return [
        axis
        for axis in Axis
        if not fits_broadcast(clusters[axis][axis.id, axis.cluster])
    ]


def attach_clusters(
    ratings: DataFrame,
    clusters: Clusters,
    how: str = "inner",
    oversized: list[Axis] | None = None,
) -> DataFrame:
    """Join ``user_cluster`` and ``item_cluster`` onto each rating.

    Both joins share one scan. For axes too large to broadcast, one earlier pass finds the skewed
    keys to salt. When processing many batches, compute ``oversized_axes`` once and pass it in.
    """
    oversized = oversized_axes(clusters) if oversized is None else oversized
    salt_counts = (
        compute_salt_counts(ratings, [[axis.id] for axis in oversized])
        if oversized
        else []
    )
    clustered = ratings
    for axis in Axis:
        lookup = clusters[axis].select(axis.id, axis.cluster)
        if axis in oversized:
            clustered = salted_join(
                clustered, lookup, [axis.id], how, salt_counts[oversized.index(axis)]
            )
        else:
            clustered = clustered.join(broadcast(lookup), axis.id, how)
    return clustered.select(*ratings.columns, *BLOCK_KEYS)


def block_means(clustered: DataFrame, shape: Shape = DEFAULT_SHAPE) -> Blocks:
    """Compute block statistics from ratings with cluster columns attached."""
    sums = clustered.selectExpr(*BLOCK_KEYS, "1 AS n", "score AS total", "0D AS ss")
    return Blocks.from_sums(sums, shape)


def cluster_profiles(
    clustered: DataFrame, keys: Sequence[str], copies: str = "1"
) -> DataFrame:
    """Aggregate score count, sum and sum of squares by id and cluster on the other axis.

    ``ss`` is the sum of squares around the profile mean, which unlike ``total_sq`` is numerically
    stable for large scores. ``copies`` names a frequency weight column: the number of identical
    ratings each row represents.
    """
    return clustered.groupBy(*keys).agg(
        expr(f"sum({copies}) AS n"),
        expr(f"sum({copies} * score) AS total"),
        expr(f"sum({copies} * score * score) AS total_sq"),
        expr(f"{weighted_ss_sql(f'{copies} * score', copies)} AS ss"),
    )


def best_clusters(
    profiles: DataFrame, axis: Axis, blocks: Blocks, extra_aggs: Sequence[str] = ()
) -> DataFrame:
    """Find the cluster that minimises the squared error for each user or item profile.

    The result has the id, ``n``, the squared ``errors`` of all clusters, ``new_cluster`` (the
    lowest index on ties) and the SQL aggregates in ``extra_aggs``. A cluster's error is the sum of
    squares within the profile rows plus the weighted squared distance of their means from the
    cluster's block means. Both are plain sums, so rows need not be replicated per cluster.
    """
    candidates = blocks.means if axis is Axis.USER else blocks.means.T
    errors_sql = ", ".join(
        f"sum(ss) + sum(n * pow(mean - {double_array_literal(means)}[{axis.other.cluster}], 2D))"
        for means in candidates
    )
    when_clauses = " ".join(
        f"WHEN errors[{idx}] <= tie_limit THEN {idx}" for idx in range(len(candidates))
    )
    return (
        profiles.selectExpr("*", "total / n AS mean")
        .groupBy(axis.id)
        .agg(*map(expr, ["sum(n) AS n", f"array({errors_sql}) AS errors", *extra_aggs]))
        .selectExpr(
            "*",
            f"array_min(errors) * (1 + {TIE_TOLERANCE}D) + {TIE_TOLERANCE}D AS tie_limit",
        )
        .selectExpr("* EXCEPT (tie_limit)", f"CASE {when_clauses} END AS new_cluster")
    )


def reassign_clusters(
    clustered: DataFrame, axis: Axis, shape: Shape = DEFAULT_SHAPE
) -> DataFrame:
    """Reassign each id on ``axis`` to its best cluster and report the error before and after."""
    ratings = materialize_parquet(clustered, "tagged-ratings")
    n_ratings = ratings.count()
    n_tasks = compute_num_tasks(
        ratings.sparkSession, n_ratings, MIN_RATINGS_PER_TASK, MOST_RATINGS_PER_TASK
    )
    # Map-side aggregation barely reduces ratings in input order, so repartition by id first.
    salted = salt_skewed_keys(
        ratings, [axis.id], compute_salt_counts(ratings, [[axis.id]])[0]
    )
    salted = salted.repartition(n_tasks, axis.id, "_salt")
    profiles = checkpoint_df(
        cluster_profiles(salted, [axis.id, "_salt", *BLOCK_KEYS]).drop("_salt")
    )
    blocks = Blocks.from_sums(profiles, shape)
    # Shuffle before aggregating: profile rows are few per id and narrower than partial aggregates.
    profiles_by_id = profiles.repartition(n_tasks, axis.id)
    assignments = best_clusters(
        profiles_by_id, axis, blocks, [f"max({axis.cluster}) AS old_cluster"]
    )
    return assignments.selectExpr(
        axis.id,
        "n",
        "old_cluster",
        "new_cluster",
        "errors[old_cluster] AS old_error",
        "errors[new_cluster] AS new_error",
    )
