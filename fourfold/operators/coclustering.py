"""Alternating co-clustering: reassign all users, recompute block means, then repeat for items."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from fourfold.execution import cached, coalesce_to_cores, new_scratch_path
from fourfold.operators.blocks import (
    DEFAULT_SHAPE,
    Axis,
    Blocks,
    Clusters,
    Shape,
    best_clusters,
    random_cluster,
    filter_valid_ratings,
)
from fourfold.operators.rating_matrix import ClusterAssignment, RatingMatrix
from fourfold.sources.commits import Commit, CommitLog, Table
from fourfold.sources.folders import bind_folder_to_settings

DEFAULT_ITERATIONS = 10

_SAVED = {
    axis: Table(
        f"{axis.value}s", f"{axis.id} bigint, {axis.cluster} int, n bigint, mean double"
    )
    for axis in Axis
}


class TrainingStep(NamedTuple):
    """Training metrics after reassigning one axis and recomputing the block means."""

    n_moved: int
    sq_error: float
    rmse: float | None
    empty_blocks: int


@dataclass(frozen=True)
class Coclustering:
    """A trained co-clustering model.

    ``clusters`` has a table per axis: the id, its cluster, and the count ``n`` and ``mean`` of its
    scores. ``trace`` has the initial metrics followed by two steps per iteration.
    """

    clusters: Clusters
    blocks: Blocks
    trace: list[TrainingStep]


def cocluster(
    ratings: DataFrame,
    shape: Shape = DEFAULT_SHAPE,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = 42,
    progress_path: str | None = None,
) -> Coclustering:
    """Co-cluster rows of ``user_id``, ``item_id`` and ``score`` with random initialisation."""
    with RatingMatrix(filter_valid_ratings(ratings)) as matrix:
        return refine_clusters(
            matrix,
            init_random_clusters(matrix, shape, seed),
            shape,
            iterations,
            progress_path,
        )


def init_random_clusters(matrix: RatingMatrix, shape: Shape, seed: int) -> Clusters:
    """Assign a uniformly random cluster to every user and item in the matrix."""
    return {
        axis: matrix.entities.filter(col("axis") == axis.value)
        .selectExpr(f"id AS {axis.id}")
        .withColumn(axis.cluster, random_cluster(axis.id, axis, shape, seed))
        for axis in Axis
    }


def refine_clusters(
    matrix: RatingMatrix,
    start: Clusters,
    shape: Shape = DEFAULT_SHAPE,
    iterations: int = DEFAULT_ITERATIONS,
    progress_path: str | None = None,
) -> Coclustering:
    """Refine ``start``, which must assign exactly one cluster to every user and item in the matrix.

    Assignments are checkpointed to ``progress_path`` after each iteration, which also truncates
    lineage. A later call with the same path resumes from the last checkpoint. Training stops early
    when an iteration changes no assignments, since it has then converged.
    """
    if iterations < 1 or min(shape) < 1:
        raise ValueError(
            "Co-clustering needs at least one iteration and one cluster per axis."
        )
    path = progress_path or new_scratch_path(matrix.spark, "coclustering")
    row_counts, fingerprint = _count_and_fingerprint(start)
    settings = {"shape": shape, "ratings": matrix.fingerprint, "start": fingerprint}
    bind_folder_to_settings(matrix.spark, path, settings)
    log = CommitLog(matrix.spark, path)
    n_completed = log.last or 0
    if n_completed > iterations:
        raise ValueError(
            f"{path} already holds {n_completed} iterations, more than {iterations}."
        )

    assignments = {
        axis: ClusterAssignment(
            log.latest(_SAVED[axis]) if n_completed else start[axis],
            row_counts[axis],
            n_clusters,
        )
        for axis, n_clusters in zip(Axis, shape, strict=True)
    }
    # A reassignment's metrics are recorded on the next pass, which computes the resulting blocks.
    state = log.facts(n_completed) if n_completed else {"trace": [], "n_moved": 0}
    trace = [TrainingStep(*step) for step in state["trace"]]
    n_moved = state["n_moved"]
    while n_completed < iterations and not (
        trace and trace[-1].n_moved == n_moved == 0
    ):
        n_completed += 1
        with log.commit(n_completed) as commit:
            for axis in Axis:
                with cached(matrix.profiles(axis, assignments)) as profiles:
                    blocks = Blocks.from_sums(coalesce_to_cores(profiles), shape)
                    trace.append(_build_training_step(matrix, blocks, n_moved))
                    reassigned, n_moved = _reassign_axis(profiles, axis, blocks, commit)
                assignments[axis] = assignments[axis]._replace(table=reassigned)
            commit.facts.update(trace=trace, n_moved=n_moved)
        log.discard_before(n_completed)

    blocks = Blocks.from_sums(
        coalesce_to_cores(matrix.profiles(Axis.USER, assignments)), shape
    )
    trace += [_build_training_step(matrix, blocks, n_moved)] * (
        1 + 2 * (iterations - n_completed)
    )
    return Coclustering({axis: assignments[axis].table for axis in Axis}, blocks, trace)


def _count_and_fingerprint(start: Clusters) -> tuple[dict[Axis, int], int | None]:
    """Return the row count of each initial assignment table and a fingerprint of both."""
    users, items = (
        start[axis].selectExpr(f"'{axis.value}' AS axis", axis.id, axis.cluster)
        for axis in Axis
    )
    count_exprs = [f"count_if(axis = '{axis.value}')" for axis in Axis]
    *row_counts, fingerprint = (
        users.union(items).selectExpr(*count_exprs, "bit_xor(xxhash64(*))").first()
    )
    return dict(zip(Axis, row_counts, strict=True)), fingerprint


def _reassign_axis(
    profiles: DataFrame, axis: Axis, blocks: Blocks, commit: Commit
) -> tuple[DataFrame, int]:
    """Write each id's best cluster; return the saved table and the number of ids that changed."""
    extra_aggs = [f"max({axis.cluster}) AS old_cluster", "sum(total) AS total"]
    observation = Observation()
    assignments = best_clusters(profiles, axis, blocks, extra_aggs).observe(
        observation, expr("count_if(new_cluster != old_cluster) AS n_moved")
    )
    clusters = assignments.selectExpr(
        f"bigint({axis.id}) AS {axis.id}",
        f"new_cluster AS {axis.cluster}",
        "n",
        "total / n AS mean",
    )
    return (
        commit.write(_SAVED[axis], coalesce_to_cores(clusters)),
        observation.get["n_moved"],
    )


def _build_training_step(
    matrix: RatingMatrix, blocks: Blocks, n_moved: int
) -> TrainingStep:
    if blocks.n.sum() != matrix.n_ratings:
        raise ValueError(
            "Every rated user and item needs exactly one starting cluster."
        )
    rmse = math.sqrt(blocks.sq_error / matrix.n_ratings) if matrix.n_ratings else None
    return TrainingStep(n_moved, blocks.sq_error, rmse, int((blocks.n == 0).sum()))
