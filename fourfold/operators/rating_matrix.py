"""Ratings partitioned and cached once for reuse across co-clustering iterations."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count, expr

from fourfold.execution import checkpoint_df, compute_num_tasks
from fourfold.operators.blocks import Axis, cluster_profiles, distinct_entities
from fourfold.operators.lookup import get_broadcast_threshold, fixed_width_bytes
from fourfold.operators.packed_clusters import attach_packed_clusters, add_positions

MIN_ROWS_PER_TASK = 50_000
MOST_ROWS_PER_TASK = 2_000_000
# Salt buckets are this many times smaller than a partition, so collisions cause little skew.
_SPLITS_PER_PARTITION = 8
# Assignments are rebroadcast on every update, so an unpacked table is limited to a fraction of the
# broadcast threshold.
_BROADCASTS_PER_RUN = 64


class ClusterAssignment(NamedTuple):
    """The id-to-cluster table for one axis, with upper bounds on its row and cluster counts."""

    table: DataFrame
    most_rows: int
    n_clusters: int = 2**31 - 1


class RatingMatrix:
    """Two cached copies of the ratings, one partitioned by user and one by item.

    Duplicate ratings are aggregated into one row with a count ``n``. A user or item with more rows
    than an average partition is salted. The copies are built from a checkpoint, so a lost partition
    is recomputed from shared storage. Exiting the context manager unpersists the cached data.
    """

    def __init__(self, ratings: DataFrame):
        self.spark = ratings.sparkSession
        df = checkpoint_df(
            ratings.groupBy("user_id", "item_id", "score").agg(count("*").alias("n"))
        )
        n_rows, self.n_ratings, self.fingerprint = df.selectExpr(
            "count(*)",
            "coalesce(sum(n), 0)",
            "bit_xor(xxhash64(user_id, item_id, score, n))",
        ).first()
        self.partitions = compute_num_tasks(
            self.spark, n_rows, MIN_ROWS_PER_TASK, MOST_ROWS_PER_TASK
        )
        self.entities = checkpoint_df(distinct_entities(df))

        # Each axis has fewer skewed ids than there are partitions, so they are safe to broadcast.
        rows_per_partition = 1 + n_rows // self.partitions
        skewed_ids = self.entities.filter(col("n") > rows_per_partition)
        salt_count_sql = (
            f"int(ceil({_SPLITS_PER_PARTITION} * n / {rows_per_partition})) AS pieces"
        )
        self._pieces = {
            Axis(name): skewed_ids.filter(f"axis = '{name}'").selectExpr(
                f"id AS {Axis(name).id}", salt_count_sql
            )
            for name in skewed_ids.agg(collect_set("axis")).first()[0]
        }
        for axis in self._pieces:
            salt = expr(f"int(pmod(xxhash64({axis.other.id}, score), pieces))")
            df = (
                self._with_pieces(df, axis).withColumn(_salt(axis), salt).drop("pieces")
            )

        broadcast_threshold = get_broadcast_threshold(self.spark)
        self._places = {}
        for name, n_ids in self.entities.groupBy("axis").count().collect():
            # A bit-packed assignment takes about one byte per id.
            if (
                n_ids
                <= broadcast_threshold
                < fixed_width_bytes(n_ids, 2) * _BROADCASTS_PER_RUN
            ):
                ids = self.entities.filter(f"axis = '{name}'").selectExpr(
                    f"id AS {Axis(name).id}"
                )
                n_tasks = compute_num_tasks(
                    self.spark, n_ids, MIN_ROWS_PER_TASK, MOST_ROWS_PER_TASK
                )
                self._places[Axis(name)] = add_positions(ids, n_tasks).persist()
        self._copies = {axis: self._copy(df, axis).persist() for axis in Axis}
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        for axis in self._places:
            self._copies[axis].count()

    def __enter__(self) -> "RatingMatrix":
        return self

    def __exit__(self, *exc_info) -> None:
        for df in (*self._copies.values(), *self._places.values()):
            df.unpersist()

    def profiles(
        self, axis: Axis, assignments: dict[Axis, ClusterAssignment]
    ) -> DataFrame:
        """Sum each id's scores by block. A salted id may have separate rows for each salt bucket.

        The ratings are never shuffled. The other axis's assignments are broadcast, either directly
        if small or bit-packed if larger. If too large for both, they are joined to the copy
        partitioned by that axis, and only partial sums are shuffled.
        """
        other_assignment = assignments[axis.other]
        if axis.other in self._places:
            clusters = other_assignment.table.select(axis.other.id, axis.other.cluster)
            indexed_clusters = self._places[axis.other].join(
                clusters.hint("merge"), axis.other.id, "left"
            )
            clustered_df = attach_packed_clusters(
                self._copies[axis],
                indexed_clusters,
                axis.other.cluster,
                other_assignment.n_clusters,
            )
        else:
            partition_axis = (
                axis if self._fits_broadcast(other_assignment) else axis.other
            )
            clustered_df = self._attach(
                self._copies[partition_axis], axis.other, other_assignment
            )
        profiles = cluster_profiles(
            clustered_df, [*self._keys(axis), axis.other.cluster], copies="n"
        )
        return self._attach(profiles.drop("total_sq"), axis, assignments[axis])

    def _copy(self, df: DataFrame, axis: Axis) -> DataFrame:
        """Partition the ratings by ``axis``, adding the other axis's ``place`` if it is packed."""
        if axis.other in self._places:
            by_other_axis = self._partitioned(df, axis.other)
            df = self._join_in_place(
                by_other_axis, axis.other, self._places[axis.other]
            )
        return self._partitioned(df, axis).sortWithinPartitions(axis.id)

    def _attach(
        self, df: DataFrame, axis: Axis, assignment: ClusterAssignment
    ) -> DataFrame:
        clusters = assignment.table.select(axis.id, axis.cluster)
        if axis not in self._places and self._fits_broadcast(assignment):
            return df.join(broadcast(clusters), axis.id)
        return self._join_in_place(df, axis, clusters)

    def _join_in_place(
        self, df: DataFrame, axis: Axis, lookup_df: DataFrame
    ) -> DataFrame:
        """Co-partition and join a one-row-per-id table to ``df``, already partitioned by ``axis``."""
        if axis in self._pieces:
            lookup_df = self._with_pieces(lookup_df, axis).selectExpr(
                *lookup_df.columns, f"explode(sequence(0, pieces - 1)) AS {_salt(axis)}"
            )
        return df.join(
            self._partitioned(lookup_df, axis).hint("merge"), self._keys(axis)
        )

    def _fits_broadcast(self, assignment: ClusterAssignment) -> bool:
        return fixed_width_bytes(assignment.most_rows, 2) <= get_broadcast_threshold(
            self.spark
        )

    def _with_pieces(self, df: DataFrame, axis: Axis) -> DataFrame:
        return df.join(broadcast(self._pieces[axis]), axis.id, "left").fillna(
            1, ["pieces"]
        )

    def _keys(self, axis: Axis) -> list[str]:
        return [axis.id, _salt(axis)] if axis in self._pieces else [axis.id]

    def _partitioned(self, df: DataFrame, axis: Axis) -> DataFrame:
        return df.repartition(self.partitions, *self._keys(axis))


def _salt(axis: Axis) -> str:
    return f"{axis.value}_salt"
