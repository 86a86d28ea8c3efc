"""Multinomial logistic regression by Newton's method, for many examples with few features.

Each pass aggregates over the examples in Spark. Only the sums are collected to the driver, and
their size depends on the label and feature counts. This module is pickled by value for executors.
"""

import math
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fourfold.execution import cached

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this product of two labels' probabilities, an example adds little to their Hessian block.
_FAINT_DOUBT = 1e-3
# Early iterations only approximate the optimum, so a subsample of this size is sufficient.
WARM_UP_EXAMPLES = 50_000
_WARM_UP_TOLERANCE = 2e-3
# Minimum subsampling stride at which a warm-up is worth its cost.
_LEAST_STRIDE = 10


def pack_examples(examples: DataFrame) -> DataFrame:
    """Pack ``label`` and ``features`` into binary blocks that can be read without conversion."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            arrays = {"labels": batch["label"], "features": batch["features"].flatten()}
            yield pa.record_batch(
                {name: [array.to_numpy().tobytes()] for name, array in arrays.items()}
            )

    typed_df = examples.selectExpr(
        "int(label) AS label", "CAST(features AS array<double>) features"
    )
    return typed_df.mapInArrow(pack_batches, "labels binary, features binary")


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for label_bytes, feature_bytes in zip(*batch.columns, strict=True):
            labels = np.frombuffer(label_bytes.as_buffer(), np.int32)
            yield labels, np.frombuffer(feature_bytes.as_buffer()).reshape(
                len(labels), -1
            )


def sum_over_blocks(
    blocks: DataFrame,
    block_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum ``block_fn(labels, features)``, a vector of length ``size``, over all blocks."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for labels, features in _unpack_blocks(batches):
            sums += block_fn(labels, features)
        indices = np.flatnonzero(sums).astype(np.int32)
        yield pa.record_batch({"place": indices, "total": sums[indices]})

    partial_sums = blocks.mapInArrow(sum_partition, "place int, total double")
    indices, sums = partial_sums.groupBy("place").sum("total").toArrow().columns
    totals = np.zeros(size)
    totals[indices.to_numpy()] = sums.to_numpy()
    return totals


def fit_newton_weights(
    blocks: DataFrame,
    label_counts: np.ndarray,
    basis: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Fit weights on ``features @ basis``, returning one row per label with a non-zero count.

    The basis must decorrelate the features. Each iteration is one pass, and a step that increases
    the loss is halved. The fit stops when the predicted drop in mean loss is at most ``tolerance``.

    For large datasets, a warm-up on a subsample provides the initial weights. The main fit and its
    convergence check always use all examples. Both phases count towards ``max_iterations``.
    """
    labels = np.flatnonzero(label_counts)
    n_examples = int(label_counts.sum())
    initial_weights = np.zeros((len(labels), len(basis)))
    warm_up_iterations = 0
    if (stride := n_examples // WARM_UP_EXAMPLES) >= _LEAST_STRIDE:
        with cached(_subsample_blocks(blocks, stride).repartition(2)) as sample_df:
            limits = (
                max_iterations // 5,
                max(tolerance, _WARM_UP_TOLERANCE) * WARM_UP_EXAMPLES,
            )
            initial_weights, warm_up_iterations = _minimize_loss(
                sample_df, labels, basis, initial_weights, *limits
            )
    return _minimize_loss(
        blocks,
        labels,
        basis,
        initial_weights,
        max_iterations - warm_up_iterations,
        tolerance * n_examples,
    )[0]


def _subsample_blocks(blocks: DataFrame, stride: int) -> DataFrame:
    """Sample the first and every ``stride``-th example per label into one block per partition."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = {"labels": bytearray(), "features": bytearray()}
        seen_counts = Counter()
        for labels, features in _unpack_blocks(batches):
            for label in np.unique(labels):
                row_idx = np.flatnonzero(labels == label)
                sample_idx = row_idx[-seen_counts[label] % stride :: stride]
                seen_counts[label] += len(row_idx)
                buffers["labels"] += labels[sample_idx].tobytes()
                buffers["features"] += features[sample_idx].tobytes()
        if seen_counts:
            yield pa.record_batch(
                {name: [bytes(data)] for name, data in buffers.items()}
            )

    return blocks.mapInArrow(sample_partition, blocks.schema)


def _minimize_loss(
    blocks: DataFrame,
    labels: np.ndarray,
    basis: np.ndarray,
    weights: np.ndarray,
    max_iterations: int,
    min_decrease: float,
) -> tuple[np.ndarray, int]:
    """Take Newton steps while the predicted loss decrease exceeds ``min_decrease``.

    Return the weights and the number of iterations used.
    """
    size = 1 + weights.size + math.comb(len(labels), 2) * math.comb(len(basis) + 1, 2)

    def evaluate(trial_weights: np.ndarray) -> tuple[float, np.ndarray, float]:
        def compute_block_terms(
            block_labels: np.ndarray, features: np.ndarray
        ) -> np.ndarray:
            return _loss_and_derivatives(
                trial_weights, np.searchsorted(labels, block_labels), features @ basis
            )

        loss, gradient, packed_hessian = np.split(
            sum_over_blocks(blocks, compute_block_terms, size),
            [1, 1 + trial_weights.size],
        )
        step = _newton_step(gradient.reshape(trial_weights.shape), packed_hessian)
        return loss[0], step, -gradient @ step.ravel() / 2

    loss, step, predicted_decrease = evaluate(weights)
    for iteration in range(max_iterations):
        if predicted_decrease <= min_decrease:
            return weights, iteration
        new_loss, new_step, new_decrease = evaluate(weights + step)
        if new_loss <= loss:
            weights, loss, step, predicted_decrease = (
                weights + step,
                new_loss,
                new_step,
                new_decrease,
            )
        else:
            step, predicted_decrease = step / 2, predicted_decrease / 2
    return weights, max_iterations


def _loss_and_derivatives(
    weights: np.ndarray, label_idx: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return a block's loss, gradient and the upper triangle of each label pair's Hessian term.

    Each term sums the examples' feature outer products, weighted by both labels' probabilities.
    Where those weights are negligible or uniform, the outer product is approximated by its mean,
    the identity. This only affects the convergence rate, since the loss and gradient are exact.
    """
    logits = weights @ features.T
    target_idx = (label_idx, np.arange(len(label_idx)))
    logits -= logits.max(axis=0)
    loss = -logits[target_idx].sum()
    probs = np.exp(logits, out=logits)
    probs /= (exp_sums := probs.sum(axis=0))
    loss += np.log(exp_sums).sum()

    threshold = _FAINT_DOUBT if weights.any() else 1
    uncertain_idx = np.flatnonzero(probs.max(axis=0) < 1 - threshold)
    uncertain_probs = probs.take(uncertain_idx, axis=1)
    pairs = np.triu_indices(len(weights), 1)
    upper = np.triu_indices(features.shape[1])
    packed_hessian = np.zeros((len(pairs[0]), len(upper[0])))
    remaining_weight = (probs @ probs.T)[pairs]
    for pair_idx, (i, j) in enumerate(zip(*pairs, strict=True)):
        pair_weights = uncertain_probs[i] * uncertain_probs[j]
        if len(row_idx := np.flatnonzero(pair_weights > threshold)):
            pair_weights = pair_weights[row_idx]
            examples = features.take(uncertain_idx[row_idx], axis=0)
            packed_hessian[pair_idx] = (examples.T * pair_weights @ examples)[upper]
            remaining_weight[pair_idx] -= pair_weights.sum()
    packed_hessian[:, np.equal(*upper)] += remaining_weight.clip(0)[:, None]

    probs[target_idx] -= 1
    return np.concatenate([[loss], (probs @ features).ravel(), packed_hessian.ravel()])


def _newton_step(gradient: np.ndarray, packed_hessian: np.ndarray) -> np.ndarray:
    n_labels, n_features = gradient.shape
    hessian = np.zeros((n_labels, n_features, n_labels, n_features))
    upper = np.triu_indices(n_features)
    pairs = combinations(range(n_labels), 2)
    for pair, triangle in zip(
        pairs, packed_hessian.reshape(-1, len(upper[0])), strict=True
    ):
        curvature = np.empty((n_features, n_features))
        curvature[upper] = curvature.T[upper] = triangle
        for i, j in (pair, pair[::-1]):
            hessian[i, :, i] += curvature
            hessian[i, :, j] -= curvature
    hessian = hessian.reshape(gradient.size, -1)
    # Regularize the singular Hessian: the loss is invariant to a common shift of all labels'
    # weights, and to directions outside the span of the examples.
    hessian += 1e-10 * (1 + hessian.diagonal().max()) * np.eye(gradient.size)
    step = np.linalg.solve(hessian, -gradient.ravel()).reshape(gradient.shape)
    return step - step.mean(axis=0)
