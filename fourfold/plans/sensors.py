"""Queries for sensor feature preparation and activity classification.

An example is a reading with a non-null subject and a target activity. Unless stated otherwise,
missing feature values are imputed with the feature means over all readings.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fourfold.execution import new_scratch_path
from fourfold.jobs import activity as jobs
from fourfold.jobs.activity_model import ActivityModel, read_forest_nodes
from fourfold.operators import estimates, features, validation
from fourfold.operators.validation import ExampleSet
from fourfold.plans.staging import stage_text_files, replay_lines
from fourfold.sources.tables import load_table
from fourfold.streaming.activity import current_tally, start_scoring


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sensor_readings")


def _train_and_save_model(
    spark: SparkSession, data_dir: str, model_type: str
) -> tuple[ActivityModel, str]:
    model_path = new_scratch_path(spark, f"{model_type}-model")
    return (
        jobs.train_model(_load_readings(spark, data_dir), model_path, model_type),
        model_path,
    )


def _cross_validate(
    spark: SparkSession, data_dir: str, model_type: str, scope: str = "all"
) -> DataFrame:
    with ExampleSet(_load_readings(spark, data_dir)) as examples:
        return validation.leave_one_subject_out(examples, model_type, scope)


def activity_validation_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression error for each held-out subject in the sensor log files."""
    folds = jobs.cross_validate_files(
        spark, *stage_text_files(spark, data_dir, "sensor_lines")
    )
    return folds.drop("fill_means")


def activity_validation_subjects(
    spark: SparkSession, data_dir: str, subjects: Sequence[int] = range(101, 108)
) -> DataFrame:
    """Cross-validate on ``subjects`` only, also returning the imputation means from all logs."""
    return jobs.cross_validate_files(
        spark, *stage_text_files(spark, data_dir, "sensor_lines"), subjects
    )


def select_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the activity and the 31 raw feature values of each reading."""
    return features.select_channels(_load_readings(spark, data_dir))


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each feature's observed values, used for imputation."""
    return features.feature_means(_load_readings(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per subject and feature, and across the whole table."""
    return features.missing_counts(_load_readings(spark, data_dir))


def activity_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of each subject's examples."""
    return features.label_counts(_load_readings(spark, data_dir))


def activity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table (label and 31 imputed features), partitioned by subject."""
    return jobs.write_examples(
        _load_readings(spark, data_dir), new_scratch_path(spark, "examples")
    )


def activity_examples_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table with absolute feature values, taken after imputation."""
    readings = _load_readings(spark, data_dir)
    return features.abs_features(
        features.build_examples(readings, features.compute_fill_values(readings))
    )


def subject_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every example to the train or test split of each fold."""
    examples = features.filter_labelled_readings(_load_readings(spark, data_dir))
    return validation.subject_folds(examples.select("reading_id", "subject", "label"))


def fold_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's imputation means from its training examples only."""
    examples = features.assemble_features(
        features.filter_labelled_readings(_load_readings(spark, data_dir))
    )
    means = validation.fold_feature_means(examples)
    return means.select("held_out", features.feature_name(), "n_observed", "mean")


def activity_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on all subjects, save the model and return its coefficients."""
    model, _ = _train_and_save_model(spark, data_dir, "logistic")
    return (
        model.weight_table(spark)
        .drop("offset")
        .withColumnRenamed("weight", "coefficient")
    )


def activity_logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's activity with a saved and reloaded logistic regression model."""
    _, model_path = _train_and_save_model(spark, data_dir, "logistic")
    output_path = new_scratch_path(spark, "predictions")
    predictions = jobs.predict_activities(
        _load_readings(spark, data_dir), model_path, output_path
    )
    return predictions.select(
        "reading_id", "label", "predicted_label", "predicted_activity"
    )


def activity_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on all subjects, save the model and return its parameters."""
    model, _ = _train_and_save_model(spark, data_dir, "bayes")
    column_mapping = {"offset": "log_prior", "weight": "log_weight"}
    return model.weight_table(spark).withColumnsRenamed(column_mapping)


def activity_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on all subjects, save the model and return its tree nodes."""
    _, model_path = _train_and_save_model(spark, data_dir, "forest")
    return read_forest_nodes(spark, model_path)


def activity_bayes_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the naive Bayes error for each held-out subject."""
    return _cross_validate(spark, data_dir, "bayes")


def activity_forest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest error for each held-out subject."""
    return _cross_validate(spark, data_dir, "forest")


def activity_validation_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate logistic regression, excluding the held-out subject from imputation means."""
    return _cross_validate(spark, data_dir, "logistic", scope="train")


def activity_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the naive Bayes confusion matrix over held-out subjects."""
    with ExampleSet(_load_readings(spark, data_dir)) as examples:
        return validation.confusion(validation.held_out_bayes_predictions(examples))


def activity_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three classifiers on the same folds, then train and save the best one."""
    return jobs.select_model(
        _load_readings(spark, data_dir), new_scratch_path(spark, "model-selection")
    )


def stream_activity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed logs with the saved logistic model and compare with the recorded activities."""
    _, model_path = _train_and_save_model(spark, data_dir, "logistic")
    start_query = partial(start_scoring, model_path=model_path)
    return current_tally(
        spark, replay_lines(spark, data_dir, "sensor_lines", start_query)
    )


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 quantile bins per feature, a random forest's candidate splits."""
    return estimates.feature_bins(_load_readings(spark, data_dir))
