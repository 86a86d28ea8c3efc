"""Exact nearest neighbour search over word vectors, using blockwise cosine similarity."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, exists, lit, row_number

from fourfold.execution import (
    union_as_partitions,
    materialize_parquet,
    compute_num_tasks,
)

WORDS_PER_BLOCK = 20_000
_LEAST_WORDS_PER_BLOCK = 2_000
# Number of queries and candidates in each matrix multiplication within a task.
_QUERIES_PER_STEP = 256
_CANDIDATES_PER_STEP = 1024


def nearest_words(vectors: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` nearest neighbours of each ``word`` with a non-zero ``vector``.

    The output columns are ``word``, ``place`` (the rank), ``neighbour`` and ``similarity``.

    Words are hashed into blocks. Each task holds one block of queries, scans the stored vectors and
    keeps only the top matches per query. This avoids replicating the vectors for each block, and
    word pairs are only materialized inside a matrix product.
    """
    nonzero_df = vectors.select("word", "vector").filter(
        exists("vector", lambda x: x != 0)
    )
    stored_df = materialize_parquet(nonzero_df, "word-vectors")
    n_words = stored_df.count()
    n_blocks = compute_num_tasks(
        vectors.sparkSession, n_words, _LEAST_WORDS_PER_BLOCK, WORDS_PER_BLOCK
    )
    queries, candidates = (
        stored_df.withColumn("is_query", lit(is_query)) for is_query in (True, False)
    )
    partition_inputs = [
        [queries.filter(f"pmod(xxhash64(word), {n_blocks}) = {block_id}"), candidates]
        for block_id in range(n_blocks)
    ]
    # Keep one extra neighbour, since each word matches itself.
    k = top + 1

    def normalize_vectors(batch: pa.RecordBatch) -> np.ndarray:
        matrix = (
            batch["vector"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def find_top_k(
        query_block: pa.RecordBatch, candidate_batches: Iterable[pa.RecordBatch]
    ) -> pa.RecordBatch:
        query_vectors = normalize_vectors(query_block)
        top_scores = np.full((len(query_vectors), k), -np.inf)
        top_words = np.empty((len(query_vectors), k), object)
        for batch in candidate_batches:
            candidate_vectors = normalize_vectors(batch).T
            words = batch["word"].to_numpy(zero_copy_only=False)
            for start in range(0, len(query_vectors), _QUERIES_PER_STEP):
                query_slice = slice(start, start + _QUERIES_PER_STEP)
                scores = query_vectors[query_slice] @ candidate_vectors
                improved = np.flatnonzero(
                    ~(scores.max(axis=1) <= top_scores[query_slice].min(axis=1))
                )
                query_idx = start + improved
                merged_scores = np.hstack([top_scores[query_idx], scores[improved]])
                top_idx = np.argpartition(merged_scores, -k, axis=1)[:, -k:]
                previous_words = np.take_along_axis(
                    top_words[query_idx], top_idx.clip(max=top), axis=1
                )
                top_words[query_idx] = np.where(
                    top_idx < k, previous_words, words[(top_idx - k).clip(0)]
                )
                top_scores[query_idx] = np.take_along_axis(
                    merged_scores, top_idx, axis=1
                )
        columns = {
            "word": query_block["word"].take(np.arange(top_scores.size) // k),
            "neighbour": pa.array(top_words.ravel(), query_block["word"].type),
            "similarity": top_scores.ravel(),
        }
        return pa.record_batch(columns).filter(top_scores.ravel() != -np.inf)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (is_query, filtered.slice(start, _CANDIDATES_PER_STEP))
            for batch in batches
            for is_query in (True, False)
            for filtered in [batch.filter(pc.equal(batch["is_query"], is_query))]
            for start in range(0, len(filtered), _CANDIDATES_PER_STEP)
        )
        query_block = None
        for is_query, group in groupby(chunks, itemgetter(0)):
            if is_query:
                query_block = pa.concat_batches(chunk for _, chunk in group)
            elif query_block:
                yield find_top_k(query_block, (chunk for _, chunk in group))

    schema = "word string, neighbour string, similarity double"
    matches_df = union_as_partitions(partition_inputs).mapInArrow(
        search_partition, schema
    )
    rank_window = Window.partitionBy("word").orderBy(desc("similarity"), "neighbour")
    ranked_df = matches_df.filter("word != neighbour").withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked_df.filter(col("place") <= top).select(
        "word", "place", "neighbour", "similarity"
    )
