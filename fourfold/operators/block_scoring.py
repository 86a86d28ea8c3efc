"""Scoring with a trained co-clustering model: prediction, cold start and recommendation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    sqrt,
    when,
)

from fourfold.execution import checkpoint_df
from fourfold.operators.blocks import (
    BLOCK_KEYS,
    Axis,
    Blocks,
    Clusters,
    attach_clusters,
    best_clusters,
    cluster_profiles,
    filter_valid_ratings,
)
from fourfold.operators.lookup import lookup_join
from fourfold.operators.numbering import add_row_numbers, renumber_within_groups

# Ranks are grouped into pages, each stored as a bitmask with one bit per rank.
_RANKS_PER_PAGE = 64


def predict_scores(pairs: DataFrame, clusters: Clusters, blocks: Blocks) -> DataFrame:
    """Add ``predicted_score`` and its ``basis`` to rows of ``user_id`` and ``item_id``.

    The basis is ``block`` when both ids have a cluster and their block has ratings. Otherwise it is
    ``overall``, and the prediction falls back to the mean of all training scores.
    """
    clustered = attach_clusters(pairs, clusters, how="left")
    return clustered.join(
        _non_empty_blocks(pairs.sparkSession, blocks), BLOCK_KEYS, "left"
    ).select(
        *pairs.columns,
        when(isnull("block_mean"), "overall").otherwise("block").alias("basis"),
        coalesce("block_mean", lit(blocks.overall_mean)).alias("predicted_score"),
    )


def prediction_error(
    test_ratings: DataFrame, clusters: Clusters, blocks: Blocks
) -> DataFrame:
    """Compute the test RMSE of the model and of the overall-mean baseline, grouped by basis."""
    scored = predict_scores(filter_valid_ratings(test_ratings), clusters, blocks)

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((col("score") - prediction) ** 2))

    return (
        scored.filter(isnotnull("predicted_score"))
        .groupBy("basis")
        .agg(
            count("*").alias("n_test"),
            rmse(col("predicted_score")).alias("rmse"),
            rmse(lit(blocks.overall_mean)).alias("baseline_rmse"),
        )
    )


def assign_new_entities(
    ratings: DataFrame, clusters: Clusters, blocks: Blocks
) -> DataFrame:
    """Assign each unseen user or item to its best cluster, using its ratings with known ids.

    Block means are not updated, so new entities affect neither the model nor each other.
    """
    clustered = attach_clusters(filter_valid_ratings(ratings), clusters, how="left")
    cold_start = checkpoint_df(
        clustered.filter(isnull("user_cluster") != isnull("item_cluster"))
    )

    def assign_axis(axis: Axis) -> DataFrame:
        unassigned = cold_start.filter(isnull(axis.cluster))
        profiles = cluster_profiles(unassigned, [axis.id, axis.other.cluster])
        return best_clusters(
            profiles, axis, blocks, ["sum(total) AS total"]
        ).selectExpr(
            f"'{axis.value}' AS axis",
            f"{axis.id} AS id",
            "n",
            "total / n AS mean",
            "new_cluster",
            "errors[new_cluster] AS sq_error",
        )

    return assign_axis(Axis.USER).union(assign_axis(Axis.ITEM))


def recommend(
    ratings: DataFrame, clusters: Clusters, blocks: Blocks, top_k: int = 10
) -> DataFrame:
    """Return the ``top_k`` unrated items for each user.

    Items are ranked by highest block mean, then highest rating count, then lowest id. Users in a
    cluster share one ranking, which avoids a user-item cross join. Each user gets the best ranks
    that remain after excluding the items they have rated.
    """
    users = clusters[Axis.USER].select("user_id", "user_cluster")
    items = clusters[Axis.ITEM].select("item_id", "item_cluster", "n")
    candidates = items.join(
        _non_empty_blocks(ratings.sparkSession, blocks), "item_cluster"
    )
    sort_cols = ["user_cluster", desc("block_mean"), desc("n"), "item_id"]
    ranked = add_row_numbers(candidates.drop("item_cluster"), sort_cols, "rank")
    cluster_rankings = renumber_within_groups(ranked, ["user_cluster"], "rank").drop(
        "n"
    )

    rated = lookup_join(
        filter_valid_ratings(ratings).select("user_id", "item_id"), users, ["user_id"]
    )
    rated_ranks = lookup_join(
        rated, cluster_rankings.drop("block_mean"), ["user_cluster", "item_id"]
    )
    top_ranks = _top_unrated_ranks(users, rated_ranks, top_k)
    return lookup_join(
        top_ranks, cluster_rankings, ["user_cluster", "rank"]
    ).selectExpr("user_id", "place", "item_id", "block_mean AS predicted_score")


def _top_unrated_ranks(
    users: DataFrame, rated_ranks: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's ``top_k`` lowest ranks not in ``rated_ranks``, numbered by ``place``.

    Rated ranks are aggregated into one bitmask per page. A result is either on the first pages or
    shortly after a page with fewer than ``top_k`` unrated ranks, so only those pages are exploded.
    """
    lookahead_pages = -(-top_k // _RANKS_PER_PAGE)
    keys = ["user_id", "user_cluster", "page"]
    masks = (
        rated_ranks.withColumn("page", expr(f"rank DIV {_RANKS_PER_PAGE}"))
        .groupBy(keys)
        .agg(expr(f"bit_or(shiftleft(1L, int(rank % {_RANKS_PER_PAGE}))) AS mask"))
    )
    # A fully rated sentinel page at -1 ensures that each user's first pages are exploded.
    sentinel_pages = users.selectExpr(
        "user_id", "user_cluster", "-1L AS page", "-1L AS mask"
    )
    needs_lookahead = f"{_RANKS_PER_PAGE} - bit_count(mask) < {top_k}"
    candidate_pages = (
        masks.union(sentinel_pages)
        .selectExpr(
            "*",
            f"explode(sequence(0, if({needs_lookahead}, {lookahead_pages}, 0))) AS ahead",
        )
        .withColumn("page", expr("page + ahead"))
        .groupBy(keys)
        .agg(
            expr("bit_or(if(ahead = 0, mask, 0)) AS mask"),
            expr("max(ahead) > 0 AS opened"),
        )
        .filter("opened")
    )
    unrated_ranks = (
        candidate_pages.selectExpr(
            "*", f"explode(sequence(0, {_RANKS_PER_PAGE - 1})) AS bit"
        )
        .filter(
            f"bit_get(mask, bit) = 0 AND bit_count(~mask & ~shiftleft(-1L, bit)) < {top_k}"
        )
        .selectExpr(
            "user_id", "user_cluster", f"page * {_RANKS_PER_PAGE} + bit AS rank"
        )
    )
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("rank"))
    return unrated_ranks.withColumn("place", row_number).filter(col("place") <= top_k)


def _non_empty_blocks(spark: SparkSession, blocks: Blocks) -> DataFrame:
    """Return the blocks that have ratings, broadcast because the grid size bounds their number."""
    non_empty = blocks.to_frame(spark).filter("n > 0")
    return broadcast(non_empty.selectExpr(*BLOCK_KEYS, "mean AS block_mean"))
