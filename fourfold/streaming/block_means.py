"""Update the block means and squared errors of a saved co-clustering from a stream of ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fourfold.execution import cached
from fourfold.functions.numbers import all_not_null, is_finite
from fourfold.operators.blocks import (
    BLOCK_KEYS,
    Clusters,
    attach_clusters,
    oversized_axes,
)
from fourfold.operators.moments import (
    SUMMARY_SCHEMA,
    finalize_summaries,
    merge_summaries,
    partial_summaries,
)
from fourfold.sources.commits import Commit, Table
from fourfold.sources.tables import SCHEMAS
from fourfold.streaming.sink import get_commit_log, start_commit_sink

BLOCKS = Table("blocks", f"user_cluster int, item_cluster int, {SUMMARY_SCHEMA}")
REJECTED_RATINGS = Table(
    "set_aside", f"{SCHEMAS['ratings']}, user_cluster int, item_cluster int"
)


def start_block_means(
    ratings: DataFrame, output: str, clusters: Clusters, every: str | None = None
) -> StreamingQuery:
    """Aggregate ratings by block, quarantining those that lack a block or a finite score."""
    oversized = oversized_axes(clusters)

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        is_valid = all_not_null(*BLOCK_KEYS, "score") & is_finite("score")
        with cached(
            attach_clusters(batch_df, clusters, "left", oversized)
        ) as clustered_ratings:
            commit.write(REJECTED_RATINGS, clustered_ratings.filter(~is_valid))
            batch_summaries = partial_summaries(clustered_ratings, BLOCK_KEYS, "score")
            summaries = commit.log.latest(BLOCKS).unionByName(batch_summaries)
            commit.write(BLOCKS, merge_summaries(summaries, BLOCK_KEYS))

    return start_commit_sink(ratings, output, write_batch, every)


def current_block_means(spark: SparkSession, output: str) -> DataFrame:
    """Return ``n``, ``mean`` and ``sq_error`` for each block that has ratings."""
    blocks = (
        get_commit_log(spark, output).latest(BLOCKS).withColumn("sq_error", col("ss"))
    )
    return finalize_summaries(blocks).select(*BLOCK_KEYS, "n", "mean", "sq_error")
