"""Tests for the Newton logistic regression solver, using synthetic training examples."""

import numpy as np
import pytest

from fourfold.execution import create_small_df
from fourfold.operators import classifiers, newton
from fourfold.sources.sensor_layout import ACTIVITIES
from tests.test_classification import generate_session_rows


def create_training_examples(spark, noise):
    """Build examples with widely varying feature scales and zero, constant and collinear features."""
    rows = np.array(generate_session_rows(each=100, noise=noise))
    features = rows[:, 2:] * np.logspace(-3, 3, 31)
    labels = np.searchsorted(ACTIVITIES, rows[:, 1])
    features[:, 0], features[:, 1], features[:, 2] = 0, 36.6, 2 * features[:, 3]
    pairs = list(zip(labels.tolist(), features.tolist(), strict=True))
    return (
        create_small_df(spark, pairs, "label int, features array<double>"),
        features,
        labels,
    )


def test_newton_matches_lbfgs_loss_within_ten_iterations(spark, monkeypatch):
    examples, features, labels = create_training_examples(spark, noise=5)

    def compute_loss(model):
        logits = features @ model.weights.T
        return (
            np.logaddexp.reduce(logits, 1) - logits[labels[:, None] == model.labels]
        ).mean()

    lbfgs_model = classifiers.fit_logistic(examples, tolerance=1e-10)
    monkeypatch.setattr(classifiers, "LEAST_EXAMPLES_FOR_NEWTON", len(labels))
    newton_model = classifiers.fit_logistic(examples, max_iterations=10)
    assert compute_loss(newton_model) == pytest.approx(
        compute_loss(lbfgs_model), abs=2e-6
    )
    assert (
        newton_model.labels.tolist() == [1, 7, 17]
        and newton_model.n_examples.tolist() == [300] * 3
    )


def test_newton_weights_are_finite_on_separable_data(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "LEAST_EXAMPLES_FOR_NEWTON", 0)
    examples, features, labels = create_training_examples(spark, noise=0.5)
    model = classifiers.fit_logistic(examples.repartition(4, "label"))
    assert np.isfinite(model.weights).all()
    assert (model.labels[(features @ model.weights.T).argmax(1)] == labels).all()


def test_warm_start_reaches_same_loss_in_fewer_full_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 3, 30_000)
    features = 0.5 * rng.normal(size=(3, 31))[labels] + rng.normal(
        size=(len(labels), 31)
    )
    pairs = list(zip(labels.tolist(), features.tolist(), strict=True))
    examples = create_small_df(
        spark, pairs, "label int, features array<double>"
    ).coalesce(2)
    sum_over_blocks = newton.sum_over_blocks

    def measure_loss_and_full_passes():
        scanned_blocks = []

        def spy_sum_over_blocks(blocks, *args):
            scanned_blocks.append(blocks)
            return sum_over_blocks(blocks, *args)

        monkeypatch.setattr(newton, "sum_over_blocks", spy_sum_over_blocks)
        logits = features @ classifiers.fit_logistic(examples).weights.T
        losses = np.logaddexp.reduce(logits, 1) - logits[np.arange(len(labels)), labels]
        return losses.mean(), sum(
            blocks is scanned_blocks[-1] for blocks in scanned_blocks
        )

    monkeypatch.setattr(classifiers, "LEAST_EXAMPLES_FOR_NEWTON", 0)
    cold_loss, cold_passes = measure_loss_and_full_passes()
    monkeypatch.setattr(newton, "WARM_UP_EXAMPLES", 3000)
    warm_loss, warm_passes = measure_loss_and_full_passes()
    assert (
        warm_loss == pytest.approx(cold_loss, abs=2e-6)
        and warm_passes <= cold_passes - 2
    )
