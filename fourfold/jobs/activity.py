"""Training data preparation, cross-validation and model selection for activity classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fourfold.execution import create_small_df, materialize_parquet
from fourfold.functions.numbers import double_array_literal
from fourfold.jobs.activity_model import ActivityModel
from fourfold.operators.classifiers import FITTERS
from fourfold.operators.features import build_examples, compute_fill_values
from fourfold.operators.validation import (
    ExampleSet,
    leave_one_subject_out,
    union_groups,
)
from fourfold.sources.feeds import parse_sensor_logs, quarantine_bad_lines
from fourfold.sources.folders import bind_folder_to_settings
from fourfold.sources.sensor_layout import FEATURES
from fourfold.sources.tables import load_or_build_table, write_result
from fourfold.sources.text_files import Paths, fingerprint_input, read_lines


def cross_validate_files(
    spark: SparkSession,
    input_paths: Paths,
    output: str,
    subjects: Sequence[int] | None = None,
    classifier: str = "logistic",
    impute_scope: str = "all",
    strict: bool = False,
) -> DataFrame:
    """Evaluate a classifier on sensor logs with leave-one-subject-out cross-validation.

    Returns ``<output>/folds``. Each row includes ``fill_means``, computed over all logs regardless
    of ``subjects``. Invalid lines are written to ``<output>/quarantine``. Rerunning with the same
    arguments skips completed folds.
    """
    subjects = None if subjects is None else sorted(set(subjects))
    run_config = {
        "subjects": subjects,
        "classifier": classifier,
        "impute_scope": impute_scope,
    }
    bind_folder_to_settings(
        spark, output, {"input": fingerprint_input(spark, input_paths), **run_config}
    )
    parsed = parse_sensor_logs(read_lines(spark, input_paths))
    readings = materialize_parquet(
        quarantine_bad_lines(parsed, f"{output}/quarantine", strict), "readings"
    )
    with ExampleSet(readings, subjects) as examples:
        folds = leave_one_subject_out(
            examples, classifier, impute_scope, f"{output}/progress"
        )
    folds = folds.withColumn(
        "fill_means", expr(double_array_literal(examples.fill_means))
    )
    return load_or_build_table(spark, f"{output}/folds", lambda: folds)


def write_examples(readings: DataFrame, output: str) -> DataFrame:
    """Write ``fill_means`` and ``examples`` (partitioned by subject), and return the examples."""
    means = compute_fill_values(readings)
    rows = list(zip(FEATURES, means, strict=True))
    means_df = create_small_df(
        readings.sparkSession, rows, "feature string, mean double"
    )
    write_result(means_df.coalesce(1), f"{output}/fill_means")
    return write_result(
        build_examples(readings, means), f"{output}/examples", ["subject"]
    )


def train_model(
    readings: DataFrame, model_path: str, kind: str = "logistic"
) -> ActivityModel:
    """Train a classifier on all subjects and save it."""
    with ExampleSet(readings) as examples:
        model = ActivityModel.fit(examples, kind)
    model.save(readings.sparkSession, model_path)
    return model


def predict_activities(readings: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score all readings, labelled or not, with a saved model and write them to ``output``."""
    model = ActivityModel.load(readings.sparkSession, model_path)
    return write_result(model.predict(readings), output)


def select_model(readings: DataFrame, output: str) -> DataFrame:
    """Cross-validate the classifiers on the same folds and return one summary row for each.

    Writes ``<output>/fold_errors``. The classifier with the lowest mean error (ties broken by name)
    is refit on all examples and saved to ``<output>/model``.
    """
    with ExampleSet(readings) as examples:
        folds = union_groups(
            leave_one_subject_out(examples, kind).withColumn("model", lit(kind))
            for kind in FITTERS
        )
        by_model = write_result(folds, f"{output}/fold_errors").groupBy("model")
        summary = by_model.agg(
            expr("int(count(*)) AS n_folds"),
            expr("sum(n_test) AS n_examples"),
            expr("max(mean_error) AS mean_error"),
            expr("max(test_error) AS worst_error"),
        )
        best_kind = summary.selectExpr(
            "min_by(model, struct(round(mean_error, 12), model))"
        ).first()[0]
        if best_kind:
            ActivityModel.fit(examples, best_kind).save(
                readings.sparkSession, f"{output}/model"
            )
    return summary.withColumn("is_best", col("model").eqNullSafe(best_kind))
