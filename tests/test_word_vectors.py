import math
import re
from collections import Counter

import numpy as np
import pytest

from fourfold.execution import create_small_df
from fourfold.operators import neighbours
from fourfold.operators.cooccurrence import weight_cooccurrence
from tests.support import collect_sorted_rows

STATE_SCHEMA = (
    "role string, word_id bigint, params array<double>, grad_sq array<double>"
)


def compute_cost_and_gradient(cooccurrences, params):
    cost, gradient = 0.0, np.zeros_like(params)
    for (i, j), x in cooccurrences.items():
        main, context = params[0, i], params[1, j]
        residual = main[:-1] @ context[:-1] + main[-1] + context[-1] - math.log(x)
        weighted_residual = min(1, (x / 100) ** 0.75) * residual
        cost += weighted_residual * residual
        gradient[0, i] += weighted_residual * np.append(context[:-1], 1)
        gradient[1, j] += weighted_residual * np.append(main[:-1], 1)
    return cost, gradient


def train_by_brute_force(cooccurrences, params, epochs):
    grad_sq = np.ones_like(params)
    for _ in range(epochs):
        gradient = compute_cost_and_gradient(cooccurrences, params)[1]
        grad_sq += gradient**2
        params = params - 0.05 * gradient / np.sqrt(grad_sq)
    return params


def count_cooccurrences_by_brute_force(lines):
    """Return frequent (word, count) pairs in ID order and their distance-weighted co-occurrences."""
    tokenized = [line.lower().split() for line in lines]
    counts = Counter(word for line in tokenized for word in line)
    vocabulary = sorted(
        ((w, n) for w, n in counts.items() if n > 5), key=lambda row: (-row[1], row[0])
    )
    word_ids = {word: i for i, (word, _) in enumerate(vocabulary)}
    cooccurrences = Counter()
    for line in tokenized:
        for pos, word in enumerate(line):
            for distance in range(1, min(pos, 15) + 1):
                pair = word_ids.get(word), word_ids.get(line[pos - distance])
                if None not in pair:
                    cooccurrences[max(pair), min(pair)] += 1 / distance
    return vocabulary, cooccurrences


@pytest.fixture
def problem():
    """Return random co-occurrence weights and initial parameters.

    Word 0 co-occurs with every word except the last, which has no co-occurrences.
    """
    rng = np.random.default_rng(11)
    pairs = {
        (i, j) for i in range(24) for j in range(i + 1) if j == 0 or rng.random() < 0.3
    }
    return {pair: rng.uniform(0.1, 150) for pair in pairs}, rng.uniform(
        -0.5, 0.5, (2, 25, 4)
    )


@pytest.mark.parametrize("count", [0, 1, 4, 300])
def test_nearest_words_match_brute_force_across_blocks(spark, monkeypatch, count):
    monkeypatch.setattr(neighbours, "WORDS_PER_BLOCK", max(1, count // 4))
    matrix = np.random.default_rng(2).normal(size=(count, 6))
    rows = [
        *((f"{i:03}", vector) for i, vector in enumerate(matrix.tolist())),
        ("zero", [0.0] * 6),
    ]
    neighbours_df = neighbours.nearest_words(
        create_small_df(spark, rows, "word string, vector array<double>")
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert collect_sorted_rows(neighbours_df) == [
        (
            f"{i:03}",
            rank,
            f"{neighbour_id:03}",
            pytest.approx(similarities[neighbour_id]),
        )
        for i, similarities in enumerate(unit_vectors @ unit_vectors.T)
        for rank, neighbour_id in enumerate(np.argsort(-similarities)[1:11], start=1)
    ]
