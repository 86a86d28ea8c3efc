"""Bit-packed cluster assignments that can be broadcast without their ids.

Each id is assigned a fixed position (``place``) once. Rows then look up their cluster by position.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

_WORDS_PER_PAGE = 1024


def add_positions(ids: DataFrame, n_partitions: int) -> DataFrame:
    """Add a position (``place``) to distinct ids, consecutive in id order within each partition."""
    sorted_ids = ids.repartition(n_partitions, *ids.columns).sortWithinPartitions(
        *ids.columns
    )
    return sorted_ids.withColumn("place", monotonically_increasing_id())


def attach_packed_clusters(
    df: DataFrame, assignments: DataFrame, cluster_col: str, n_clusters: int
) -> DataFrame:
    """Join ``cluster_col`` from ``assignments`` to ``df`` on ``place`` via a bit-packed broadcast.

    ``assignments`` must contain every position. Rows whose cluster is null or outside
    ``[0, n_clusters)`` are dropped.
    """
    bits = int(n_clusters).bit_length()
    word_idx = f"(place DIV {64 // bits})"
    shift = f"int(place % {64 // bits} * {bits})"
    encoded = (
        f"if({cluster_col} BETWEEN 0 AND {n_clusters - 1}, {cluster_col} + 1L, 0L)"
    )
    pages = (
        assignments.groupBy(expr(f"{word_idx} AS word"))
        .agg(expr(f"bit_or(shiftleft({encoded}, {shift})) AS codes"))
        .groupBy(expr(f"word DIV {_WORDS_PER_PAGE} AS page"))
        .agg(
            expr("min(word) AS first_word"),
            expr("sort_array(collect_list(struct(word, codes))).codes AS words"),
        )
    )
    unpacked = f"shiftrightunsigned(get(words, int({word_idx} - first_word)), {shift}) & {2**bits - 1}"
    return (
        df.withColumn("page", expr(f"{word_idx} DIV {_WORDS_PER_PAGE}"))
        .join(broadcast(pages), "page")
        .select(*df.columns, expr(f"int({unpacked}) - 1 AS {cluster_col}"))
        .filter(f"{cluster_col} >= 0")
    )
