import numpy as np
import pytest

from fourfold.execution import create_small_df
from fourfold.llm.link_recall import evaluate_link_recall
from tests.llm.test_embedding_dedup import brute_force_links, table
from tests.support import INF, NAN, collect_sorted_rows


def make_link_counts(spark, rows):
    return create_small_df(spark, list(rows), "vec_id long, n_links long")


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_missed_links_reduce_recall(spark, block_rows):
    vectors = np.random.default_rng(3).standard_normal((150, 3))
    vectors = np.vstack([vectors, vectors[[0] * 60]])
    true_counts = [len(neighbours) for neighbours in brute_force_links(vectors)]
    found_counts = [count // 2 for count in true_counts]
    embeddings = table(spark, enumerate(vectors.tolist()))
    report = evaluate_link_recall(
        embeddings,
        make_link_counts(spark, enumerate(found_counts)),
        block_rows=block_rows,
    )
    n_found = sum(found_counts[::20])
    n_true = sum(true_counts[::20])
    assert collect_sorted_rows(report) == [(11, n_found, n_true, n_found / n_true)]


def test_edge_case_vectors_and_empty_table(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [None, 1.0], [NAN, 1.0], [INF, 1.0]]
    rows = [(0, vector) for vector in invalid_vectors * 2] + [(20, [1e300, 1e300])] * 2
    rows += [(None, [2.0, 2.0]), (40, [1.0, 1.0, 0.0]), (41, [5.0])]
    report = evaluate_link_recall(
        table(spark, rows), make_link_counts(spark, [(20, 2)] * 2), threshold=1
    )
    assert collect_sorted_rows(report) == [(2, 4, 4, 1.0)]
    assert collect_sorted_rows(
        evaluate_link_recall(table(spark, []), make_link_counts(spark, []))
    ) == [(0, 0, 0, None)]
