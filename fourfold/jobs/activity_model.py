"""A trained activity classifier bundled with the preprocessing needed to score raw readings."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fourfold.execution import create_small_df
from fourfold.operators import features
from fourfold.operators.classifiers import (
    FITTERS,
    Classifier,
    ForestClassifier,
    LinearClassifier,
)
from fourfold.operators.validation import ExampleSet
from fourfold.sources import folders
from fourfold.sources.sensor_layout import ACTIVITIES, FEATURES

_MODEL_LAYOUT = {"features": list(FEATURES), "activities": list(ACTIVITIES)}
_LINEAR_ARRAYS = ("labels", "n_examples", "offsets", "weights")
_NODE_SCHEMA = (
    "tree_no int, node_id int, is_leaf boolean, feature string, threshold double, left_child int, "
    "right_child int, n_examples bigint, impurity double, predicted_label int"
)


@dataclass(frozen=True)
class ActivityModel:
    """A fitted classifier and its imputation means.

    ``classifier`` is None if the training set was empty, in which case ``predict`` returns no rows.
    """

    kind: str
    classifier: Classifier | None
    fill_means: list[float]

    @classmethod
    def fit(cls, examples: ExampleSet, kind: str = "logistic") -> "ActivityModel":
        """Train a ``logistic``, ``bayes`` or ``forest`` classifier on all the examples."""
        classifier = FITTERS[kind](examples.filled()) if examples.size else None
        return cls(kind, classifier, examples.fill_means)

    def predict(self, readings: DataFrame) -> DataFrame:
        """Replace sensor columns with ``label``, ``predicted_label`` and ``predicted_activity``."""
        assembled = features.assemble_features(features.encode_labels(readings))
        imputed = features.impute_means(assembled, self.fill_means)
        if self.classifier:
            scored = self.classifier.predict(imputed)
        else:
            scored = imputed.withColumn("predicted_label", col("label")).filter(
                lit(False)
            )
        activity = features.decode_label("predicted_label")
        return scored.drop("features").withColumn("predicted_activity", activity)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, writing ``model.json`` last as a commit marker."""
        model_data = {"kind": self.kind, **_MODEL_LAYOUT, "fill_means": self.fill_means}
        if isinstance(self.classifier, ForestClassifier):
            self.classifier.forest.save(f"{path}/forest")
        elif self.classifier:
            model_data |= {
                name: getattr(self.classifier, name).tolist() for name in _LINEAR_ARRAYS
            }
            model_data["absolute"] = self.classifier.absolute
        folders.write_json(spark, f"{path}/model.json", model_data)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ActivityModel":
        model_data = folders.read_json(spark, f"{path}/model.json")
        if any(model_data[name] != value for name, value in _MODEL_LAYOUT.items()):
            raise ValueError(f"The model in {path} uses other features or activities.")
        classifier = None
        if "weights" in model_data:
            arrays = (np.array(model_data[name]) for name in _LINEAR_ARRAYS)
            classifier = LinearClassifier(*arrays, model_data["absolute"])
        elif folders.exists(spark, f"{path}/forest"):
            classifier = ForestClassifier(
                RandomForestClassificationModel.load(f"{path}/forest")
            )
        return cls(model_data["kind"], classifier, model_data["fill_means"])

    def weight_table(self, spark: SparkSession) -> DataFrame:
        """Return a linear model's parameters, one row per label and feature."""
        names = _LINEAR_ARRAYS if self.classifier else ()
        arrays = [getattr(self.classifier, name).tolist() for name in names]
        rows = [
            (label, feature, n_examples, offset, weight)
            for label, n_examples, offset, weights in zip(*arrays, strict=True)
            for feature, weight in zip(FEATURES, weights, strict=True)
        ]
        schema = (
            "label int, feature string, n_examples bigint, offset double, weight double"
        )
        return create_small_df(spark, rows, schema)


def read_forest_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved random forest's nodes. Rows with feature <= threshold go to the left child."""
    if not folders.exists(spark, f"{model_path}/forest"):
        return create_small_df(spark, [], _NODE_SCHEMA)
    nodes = spark.read.parquet(f"{model_path}/forest/data").selectExpr(
        "treeID", "nodeData.*", "nullif(nodeData.split.featureIndex, -1) AS feature_no"
    )
    return nodes.select("*", features.feature_name()).selectExpr(
        "treeID AS tree_no",
        "id AS node_id",
        "leftChild < 0 AS is_leaf",
        "feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "nullif(leftChild, -1) AS left_child",
        "nullif(rightChild, -1) AS right_child",
        "rawCount AS n_examples",
        "impurity",
        "int(prediction) AS predicted_label",
    )
