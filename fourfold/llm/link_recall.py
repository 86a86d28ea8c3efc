"""Recall evaluation for the vector links found by multi-index Hamming search.

A query set is compared with all rows by brute force, one pair of blocks per task. Vector pairs
exist only inside a matrix product, and each task returns a single count.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    try_divide,
    zeroifnull,
)

from fourfold.execution import materialize_parquet, compute_num_tasks
from fourfold.llm.arrays import unpack_list_array
from fourfold.llm.binary_codes import l2_normalise

BLOCK_ROWS = 2048
# Floating-point error can put the cosine similarity of identical vectors this far below 1.
_ROUNDING_TOLERANCE = 1e-12


def evaluate_link_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    threshold: float = 0.9,
    query_stride: int = 20,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare ``groups``, the output of ``group_similar_embeddings``, with brute-force ground truth.

    Queries are the rows whose ``vec_id`` is divisible by ``query_stride``. Returns a single row:
    ``n_found`` counts their links in ``groups``, ``n_true`` counts their true links to all other
    rows at ``threshold``, and ``recall`` is the ratio, or null if there are no true links. Only
    finite, nonzero vectors are linked, duplicate rows each count, and rows with a null id are never
    queries. The cost is O(queries * rows).
    """
    is_query = col("vec_id") % query_stride == 0
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_df = embeddings.filter(is_finite & exists("embedding", lambda x: x != 0))
    counts = count_if(is_query).alias("queries"), count("*").alias("copies")
    vectors = materialize_parquet(
        valid_df.groupBy("embedding").agg(*counts), "distinct-vectors"
    )
    *sizes, self_links = vectors.selectExpr(
        "count_if(queries > 0)", "count(*)", "coalesce(sum(queries), 0)"
    ).first()
    query_blocks, corpus_blocks = (
        max(1, math.ceil(size / block_rows)) for size in sizes
    )
    num_tasks = compute_num_tasks(
        embeddings.sparkSession,
        query_blocks * corpus_blocks,
        least_rows=1,
        most_rows=64,
    )

    def group_by_tile(
        weight_col: str,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        replicated = vectors.filter(col(weight_col) > 0).select(
            "embedding",
            col(weight_col).alias("weight"),
            F.size("embedding").alias("length"),
            pmod(F.hash("embedding"), lit(num_blocks)).alias(block_col),
            explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_col),
        )
        tile_keys = ("length", "down", "across")
        return replicated.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)

    def count_links(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        if not (len(queries) and len(corpus)):
            return pa.table({"links": [0]})
        matches = _to_unit_vectors(queries) @ _to_unit_vectors(corpus).T >= min(
            threshold, 1 - _ROUNDING_TOLERANCE
        )
        num_links = queries["weight"].to_numpy() @ (
            matches @ corpus["weight"].to_numpy()
        )
        return pa.table({"links": [num_links]})

    block_pairs = group_by_tile(
        "queries", "down", query_blocks, "across", corpus_blocks
    ).cogroup(group_by_tile("copies", "across", corpus_blocks, "down", query_blocks))
    total_links = (
        block_pairs.applyInArrow(count_links, "links long").agg(F.sum("links")).scalar()
    )
    found_counts = groups.filter(is_query).agg(
        count("*").alias("n_queries"), zeroifnull(F.sum("n_links")).alias("n_found")
    )
    report = found_counts.withColumn("n_true", zeroifnull(total_links) - self_links)
    return report.withColumn("recall", try_divide("n_found", "n_true"))


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    return l2_normalise(
        unpack_list_array(table["embedding"])[1].reshape(len(table), -1)
    )
