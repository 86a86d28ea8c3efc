"""Activity classifiers: logistic regression, naive Bayes and random forest.

Each is fitted on rows with a ``label`` and a ``features`` array with no missing values. Its
``predict`` method adds ``predicted_label`` to rows with such an array.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from fourfold.execution import cached
from fourfold.operators.newton import fit_newton_weights, pack_examples, sum_over_blocks
from fourfold.sources.sensor_layout import ACTIVITIES, FEATURES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_EXAMPLES_FOR_NEWTON = 100_000
_WIDTH = len(FEATURES)


@dataclass(frozen=True)
class LinearClassifier:
    """Predicts the label maximising offset + weights . features, with ties going to the lowest.

    The arrays have one entry, or row, per label seen in training, in ascending order. If
    ``absolute`` is set, the absolute values of the features are used.
    """

    labels: np.ndarray
    n_examples: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    absolute: bool = False

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_label`` by scoring Arrow batches as matrices.

        Each row takes several hundred multiplications, too many for generated code to be compiled.
        """

        def predict_batch(features: pa.Array) -> pa.Array:
            return self.best_labels(features)

        return df.withColumn(
            "predicted_label", arrow_udf(predict_batch, "int")("features")
        )

    def best_labels(self, features: pa.Array | pa.ChunkedArray) -> pa.Array:
        matrix = pc.list_flatten(features).to_numpy().reshape(-1, _WIDTH)
        # Unlike a BLAS product, einsum rounds a row the same way wherever it is in the batch.
        scores = np.einsum(
            "rf,lf->rl", np.abs(matrix) if self.absolute else matrix, self.weights
        )
        return pa.array(self.labels[(scores + self.offsets).argmax(1)], pa.int32())


@dataclass(frozen=True)
class ForestClassifier:
    forest: RandomForestClassificationModel

    def predict(self, df: DataFrame) -> DataFrame:
        scored = self.forest.transform(
            df.withColumn("vector", array_to_vector("features"))
        )
        return scored.select(*df.columns, expr("int(prediction) AS predicted_label"))


Classifier = LinearClassifier | ForestClassifier


def fit_logistic(
    examples: DataFrame, max_iterations: int = 100, tolerance: float = 1e-6
) -> LinearClassifier:
    """Fit multinomial logistic regression with no intercept and no regularisation.

    The optimiser runs on whitened features. This is the same model in another basis, but it takes
    about ten passes to reach the loss that raw sensor features reach in a hundred. The returned
    weights are in the original feature space.

    Large datasets use Newton's method, which needs far fewer passes than L-BFGS. Small datasets
    use L-BFGS because they are often linearly separable, leaving no finite optimum to converge to.
    """
    with cached(pack_examples(examples)) as blocks:
        counts, gram_matrix = _counts_and_products(blocks)
        labels = np.flatnonzero(counts)
        weights = np.zeros((len(labels), _WIDTH))
        if len(labels) > 1:
            basis = _whitening_matrix(gram_matrix / counts.sum())
            if counts.sum() >= LEAST_EXAMPLES_FOR_NEWTON:
                weights = fit_newton_weights(
                    blocks, counts, basis, max_iterations, tolerance
                )
            else:
                weights = _fit_lbfgs_weights(
                    examples, labels, basis, max_iterations, tolerance
                )
            weights = weights @ basis.T
    return LinearClassifier(labels, counts[labels], np.zeros(len(labels)), weights)


def _fit_lbfgs_weights(
    examples: DataFrame,
    labels: np.ndarray,
    basis: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Fit weights on ``features @ basis`` with L-BFGS, returning one row per label."""

    def whiten(features: pa.Array) -> pa.Array:
        matrix = features.flatten().to_numpy().reshape(-1, _WIDTH) @ basis
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * _WIDTH, matrix.ravel()
        )

    label_index_sql = f"array_position(array({', '.join(map(str, labels))}), label) - 1"
    training = _prepare_estimator_input(
        examples,
        expr(label_index_sql),
        len(labels),
        arrow_udf(whiten, "array<double>")("features"),
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        fitIntercept=False,
        regParam=0.0,
        maxIter=max_iterations,
        tol=tolerance,
    )
    return estimator.fit(training).coefficientMatrix.toArray()


def _counts_and_products(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the example count per label and the Gram matrix of the features."""
    n_labels = len(ACTIVITIES)

    def compute_partial_sums(labels: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(labels, minlength=n_labels), matrix.T @ matrix)

    totals = sum_over_blocks(blocks, compute_partial_sums, n_labels + _WIDTH**2)
    return totals[:n_labels].astype(np.int64), totals[n_labels:].reshape(_WIDTH, _WIDTH)


def _whitening_matrix(second_moments: np.ndarray) -> np.ndarray:
    """Return a matrix that gives the features unit second moments and zero cross moments.

    Features are not centred, since that would introduce an implicit intercept. Directions with
    near-zero eigenvalues get zero weight.
    """
    if not np.isfinite(second_moments).all():
        raise ValueError(
            "The features are too large to be squared in double precision."
        )
    scales = np.sqrt(second_moments.diagonal())
    scales[scales == 0] = 1
    eigvals, eigvecs = np.linalg.eigh(second_moments / np.outer(scales, scales))
    nonzero = eigvals > 1e-12
    return (
        (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]))
        @ eigvecs[:, nonzero].T
        / scales[:, None]
    )


def fit_naive_bayes(examples: DataFrame, smoothing: float = 1.0) -> LinearClassifier:
    """Fit multinomial naive Bayes on absolute feature values."""
    return naive_bayes_from_sums(_sum_matrix(class_sums(examples).toArrow()), smoothing)


def class_sums(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a ``sums`` array per label: the example count, then each feature's sum of magnitudes."""
    sums_sql = ", ".join(f"sum(abs(features[{idx}]))" for idx in range(_WIDTH))
    return examples.groupBy(*by, "label").agg(
        expr(f"array(double(count(*)), {sums_sql}) AS sums")
    )


def _sum_matrix(sums: pa.Table) -> np.ndarray:
    matrix = np.zeros((len(ACTIVITIES), 1 + _WIDTH))
    values = pc.list_flatten(sums["sums"]).to_numpy()
    matrix[sums["label"].to_numpy()] = values.reshape(-1, 1 + _WIDTH)
    return matrix


def predict_from_sums(examples: pa.Table, sums: pa.Table) -> pa.Table:
    """Build a naive Bayes model from class sums and append its predictions. Runs on executors."""
    predicted = naive_bayes_from_sums(_sum_matrix(sums)).best_labels(
        examples["features"]
    )
    return examples.append_column("predicted_label", predicted)


def naive_bayes_from_sums(sums: np.ndarray, smoothing: float = 1.0) -> LinearClassifier:
    """Fit naive Bayes in closed form from a matrix of ``class_sums`` with one row per label."""
    labels = np.flatnonzero(sums[:, 0])
    priors = sums[labels, 0] + smoothing
    feature_sums = sums[labels, 1:] + smoothing
    return LinearClassifier(
        labels,
        sums[labels, 0].astype(np.int64),
        np.log(priors / priors.sum()),
        np.log(feature_sums / feature_sums.sum(axis=1, keepdims=True)),
        absolute=True,
    )


def fit_random_forest(
    examples: DataFrame,
    n_trees: int = 3,
    max_depth: int = 4,
    max_bins: int = 32,
    seed: int = 42,
) -> ForestClassifier:
    """Fit a random forest with Gini impurity and sqrt(n_features) candidate features per split."""
    estimator = RandomForestClassifier(
        featuresCol="vector",
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    training = _prepare_estimator_input(
        examples, col("label"), len(ACTIVITIES), col("features")
    )
    return ForestClassifier(estimator.fit(training))


def _prepare_estimator_input(
    df: DataFrame, label: Column, n_labels: int, features: Column
) -> DataFrame:
    """Select ``pyspark.ml`` inputs, with metadata that avoids scans to count classes and features."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_labels}}
    return df.select(
        label.cast("double").alias("label", metadata=label_metadata),
        array_to_vector(features).alias(
            "vector", metadata={"ml_attr": {"num_attrs": _WIDTH}}
        ),
    )


FITTERS = {
    "bayes": fit_naive_bayes,
    "forest": fit_random_forest,
    "logistic": fit_logistic,
}
