"""Tests for shuffles and partitioning in word vector passes, using synthetic data."""

import numpy as np
import pytest

from fourfold.execution import union_as_partitions, create_small_df, materialize_parquet
from fourfold.operators import neighbours
from tests.support import get_executed_plan, collect_sorted_rows


def test_union_reads_each_group_in_order_in_its_own_partition(spark):
    numbers_df = materialize_parquet(spark.range(0, 9, 1, 3), "numbers")
    df_groups = [
        [numbers_df.filter(f"id = {8 - i}"), numbers_df.filter("id = 0")]
        for i in range(5)
    ]
    partitions = (
        union_as_partitions(df_groups).rdd.map(lambda row: row.id).glom().collect()
    )
    assert list(filter(None, partitions)) == [[8 - i, 0] for i in range(5)]


def test_nearest_words_does_not_shuffle_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "WORDS_PER_BLOCK", 20)
    monkeypatch.setattr(neighbours, "_CANDIDATES_PER_STEP", 7)
    matrix = np.random.default_rng(3).normal(size=(60, 5))
    rows = [(f"{i:02}", vector) for i, vector in enumerate(matrix.tolist())]
    vectors_df = create_small_df(spark, rows, "word string, vector array<double>")
    neighbours_df = neighbours.nearest_words(vectors_df, top=2)
    assert "Exchange" not in get_executed_plan(neighbours_df).split("InArrow")[1]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:3].ravel().tolist()
    assert [
        int(neighbour) for _, _, neighbour, _ in collect_sorted_rows(neighbours_df)
    ] == expected
