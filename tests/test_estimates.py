"""Check that each estimate is within its stated error bound of the exact value."""

from collections import Counter

import numpy as np
import pytest

from fourfold.operators import estimates
from fourfold.plans import corpus, ratings, sensors
from fourfold.sources.sensor_layout import FEATURES
from fourfold.sources.tables import load_table


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def load_tokenized_lines(spark, tables):
    return [
        row.line.lower().split()
        for row in load_table(spark, tables, "corpus_lines").collect()
    ]


def assert_frequent_words(actual, counts):
    total = counts.total()
    assert {word for word, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in actual
    }
    for word, estimate, n_tokens in actual:
        assert n_tokens == total
        assert counts[word] >= total / 2000 >= abs(estimate - counts[word])


def test_approx_rating_sizes(spark, tables):
    rows = load_table(spark, tables, "ratings").drop("rated_at").dropna().collect()
    pairs = [(user, item) for user, item, score in rows if np.isfinite(score)]
    distinct_counts = [len({pair[axis] for pair in pairs}) for axis in (0, 1)] + [
        len(set(pairs))
    ]
    n_ratings, *approx_counts = ratings.approx_rating_sizes(spark, tables).first()
    assert n_ratings == len(pairs)
    assert approx_counts == pytest.approx(distinct_counts, rel=0.05)


def test_approx_corpus_sizes(spark, tables):
    lines = load_tokenized_lines(spark, tables)
    words = [word for line in lines for word in line]
    pairs = [
        frozenset((word, context_word))
        for line in lines
        for pos, word in enumerate(line)
        for context_word in line[pos + 1 : pos + 16]
    ]
    n_tokens, n_pairs, *approx_counts = corpus.approx_corpus_sizes(
        spark, tables
    ).first()
    assert (n_tokens, n_pairs) == (len(words), len(pairs))
    assert approx_counts == pytest.approx([len(set(words)), len(set(pairs))], rel=0.05)


def test_approx_frequent_words(spark, tables):
    counts = Counter(
        word for line in load_tokenized_lines(spark, tables) for word in line
    )
    assert_frequent_words(corpus.approx_frequent_words(spark, tables).collect(), counts)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    word = """CASE WHEN id % 1000 = 1 THEN 'on_the_line' WHEN id % 2010 = 2 THEN 'too_rare'
                   WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"""
    lines = spark.range(400_000).selectExpr(f"{word} AS line")
    counts = Counter(lines.toArrow()["line"].to_pylist())
    assert_frequent_words(estimates.frequent_words(lines).collect(), counts)


def test_approx_feature_bins(spark, tables):
    readings = load_table(spark, tables, "sensor_readings").toArrow()
    actual = sorted(sensors.approx_feature_bins(spark, tables).collect())
    for feature in FEATURES:
        values = readings[feature].to_numpy()
        values = values[np.isfinite(values)]
        feature_rows = [row for row in actual if row.feature == feature]
        assert [row.edge_no for row in feature_rows] == list(
            range(1, 32) if len(values) else []
        )
        assert [row.edge for row in feature_rows] == sorted(
            row.edge for row in feature_rows
        )
        for _, edge_no, n_observed, edge in feature_rows:
            tol = 0.005 + 1 / len(values)
            assert n_observed == len(values) and edge in values
            assert (
                (values < edge).mean() - tol
                <= edge_no / 32
                <= (values <= edge).mean() + tol
            )
