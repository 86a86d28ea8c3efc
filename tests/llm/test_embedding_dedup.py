import numpy as np

from fourfold.execution import create_small_df
from fourfold.llm import queries
from fourfold.llm.binary_codes import learn_rotation, l2_normalise
from fourfold.llm.embedding_dedup import group_similar_embeddings
from tests.llm.support import find_reachable_nodes, with_conflicting_columns
from tests.support import INF, NAN, collect_sorted_rows


def table(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, list(rows), "vec_id long, embedding array<double>")
    )


def brute_force_links(vectors: np.ndarray) -> list[set]:
    similarities = l2_normalise(vectors) @ l2_normalise(vectors).T
    return [
        set(np.flatnonzero(row >= 0.9).tolist()) - {i}
        for i, row in enumerate(similarities)
    ]


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalise(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_rotation_balances_variance_across_dimensions():
    points = np.random.default_rng(0).standard_normal((2000, 8)) * np.geomspace(
        1, 0.01, 8
    )
    rotated = points @ learn_rotation(points, 200)
    np.testing.assert_allclose(
        np.linalg.norm(rotated, axis=1), np.linalg.norm(points, axis=1)
    )
    assert rotated.std(axis=0).min() > 0.5 * rotated.std(axis=0).max()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalise(rng.standard_normal((1200, 64)) + 0.5)
    above_threshold = rotate_to_cosine(unit_vectors[:800], 0.9001, rng)
    below_threshold = rotate_to_cosine(unit_vectors[800:], 0.8999, rng)
    vectors = np.vstack([unit_vectors, above_threshold, below_threshold]) * rng.uniform(
        0.1, 50, (2400, 1)
    )
    groups = group_similar_embeddings(table(spark, enumerate(vectors.tolist())))
    actual = np.array(collect_sorted_rows(groups, "vec_id", "n_links"))[:, 1]
    expected = np.array([len(neighbours) for neighbours in brute_force_links(vectors)])
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()


def test_skewed_group_is_tiled_and_each_link_counted_once(spark):
    rng = np.random.default_rng(2)
    unit_vectors = l2_normalise(rng.standard_normal((300, 32)))
    vectors = np.vstack(
        [
            unit_vectors,
            rotate_to_cosine(unit_vectors[[5] * 150 + [9] * 4], 0.999, rng),
            unit_vectors[[5, 7]],
        ]
    )
    links = brute_force_links(vectors)
    roots = [min(find_reachable_nodes(links, vec_id)) for vec_id in range(len(links))]
    groups = group_similar_embeddings(
        table(spark, enumerate(vectors.tolist())), tile_rows=40
    )
    assert collect_sorted_rows(groups) == [
        (vec_id, len(links[vec_id]), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]


def test_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [None, 1.0], [NAN, 1.0], [INF, 1.0]] * 2
    rows = [(20, [1e300, 1e300]), *[(21, [1e-300, 1e-300])] * 2, (None, [2.0, 2.1])]
    rows += [
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (24, [3.0]),
        (25, [0.5]),
        (26, [-1.0]),
    ]
    expected = [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 3, 20, True),
    ]
    expected += [(21, 3, 20, False)] * 2 + [(22, 0, 22, True), (23, 0, 23, True)]
    expected += [(24, 1, 24, True), (25, 1, 24, False), (26, 0, 26, True)]
    assert (
        collect_sorted_rows(
            group_similar_embeddings(table(spark, [*enumerate(invalid_vectors), *rows]))
        )
        == expected
    )


def test_empty_table_and_sample_vectors(spark, small_tables):
    assert group_similar_embeddings(table(spark, [])).count() == 0
    embeddings = collect_sorted_rows(
        queries.read_table(spark, small_tables, "embeddings"), "vec_id", "embedding"
    )
    links = brute_force_links(np.array([vector for _, vector in embeddings]))
    actual = collect_sorted_rows(
        queries.embedding_duplicates(spark, small_tables), "vec_id", "n_links"
    )
    assert actual == [
        (vec_id, len(neighbours))
        for (vec_id, _), neighbours in zip(embeddings, links, strict=True)
    ]
