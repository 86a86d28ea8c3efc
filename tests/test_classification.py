"""Classification tests using synthetic sensor readings with per-activity feature means."""

import numpy as np
import pytest
from pyspark.sql.functions import monotonically_increasing_id

from fourfold.execution import create_small_df
from fourfold.jobs.activity import (
    select_model,
    train_model,
    cross_validate_files,
    write_examples,
)
from fourfold.jobs.activity_model import ActivityModel, read_forest_nodes
from fourfold.operators import features, validation
from fourfold.operators.classifiers import FITTERS, LinearClassifier, fit_logistic
from fourfold.operators.validation import ExampleSet, leave_one_subject_out
from fourfold.plans import sensors
from fourfold.sources.sensor_layout import ACTIVITIES, FEATURES
from tests.support import INF, NAN, collect_sorted_rows, make_sensor_line, write_files

READINGS_SCHEMA = "subject bigint, activity int, " + ", ".join(
    f"{name} double" for name in FEATURES
)


def make_readings(spark, rows):
    """Build a readings DataFrame, padding omitted features with nulls."""
    padded_rows = [(*row, *[None] * (2 + len(FEATURES) - len(row))) for row in rows]
    return create_small_df(spark, padded_rows, READINGS_SCHEMA)


def generate_session_rows(
    subjects=(1, 2, 3), activities=(2, 9, 24), each=12, noise=0.5
):
    rng = np.random.default_rng(1)
    feature_means = {
        activity: rng.uniform(1, 9, len(FEATURES)) for activity in activities
    }
    return [
        (subject, activity, *rng.normal(feature_means[activity], noise).tolist())
        for subject in subjects
        for activity in activities
        for _ in range(each)
    ]


@pytest.fixture
def gappy(spark):
    rows = [
        (101, 1, 1.0, NAN),
        (101, 0, 9.0, 6.0),
        (102, 24, INF, -2.0),
        (102, 9, 2.0, 2.0),
    ]
    return make_readings(spark, rows)


def test_imputation_means_include_dropped_rows(spark, gappy, tmp_path):
    examples_df = write_examples(gappy, str(tmp_path))
    assert collect_sorted_rows(
        examples_df.selectExpr("label", "slice(features, 1, 3)")
    ) == [
        (0, [1, 2, 0]),
        (7, [2, 2, 0]),
        (17, [4, -2, 0]),
    ]
    assert (
        dict(spark.read.parquet(f"{tmp_path}/fill_means").collect())["heart_rate"] == 4
    )
    assert (tmp_path / "examples/subject=102").is_dir()


def test_held_out_outlier_does_not_affect_fold_means(spark):
    readings_df = make_readings(spark, [(1, 1, 1.0), (2, 1, 1e300), (3, 1, 2.0)])
    means_df = validation.fold_feature_means(
        features.assemble_features(features.filter_labelled_readings(readings_df))
    )
    outlier_fold_df = means_df.filter("held_out = 2 AND feature_no < 2")
    assert collect_sorted_rows(outlier_fold_df) == [(2, 0, 2, 1.5), (2, 1, 0, None)]


def test_holdout_split_preserves_rows_and_keeps_subjects_disjoint(gappy):
    train_df, test_df = validation.holdout_split(gappy, 101)
    assert set(collect_sorted_rows(train_df, "subject")) == {(102,)} and set(
        collect_sorted_rows(test_df, "subject")
    ) == {(101,)}
    assert validation.union_groups([train_df, test_df, test_df]).count() == 6


def test_prediction_breaks_ties_by_lowest_label(spark):
    classifier = LinearClassifier(
        np.array([3, 8]), np.ones(2), np.zeros(2), np.ones((2, 31))
    )
    df = create_small_df(spark, [[[0.3] * 31]], "features array<double>")
    assert classifier.predict(df).first().predicted_label == 3


def test_logistic_weights_are_optimal_for_unscaled_features(spark):
    rows = np.array(generate_session_rows(each=100, noise=12))
    matrix = rows[:, 2:] * np.logspace(-3, 3, 31)
    labels = np.searchsorted(ACTIVITIES, rows[:, 1])
    matrix[:, 0], matrix[:, 1], matrix[:, 2] = 0, 36.6, 2 * matrix[:, 3]
    train_rows = list(zip(labels.tolist(), matrix.tolist(), strict=True))
    model = fit_logistic(
        create_small_df(spark, train_rows, "label int, features array<double>")
    )

    exp_logits = np.exp(matrix @ model.weights.T)
    residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - (
        labels[:, None] == model.labels
    )
    scaled_gradients = residuals.T @ matrix[:, 1:] / np.abs(matrix[:, 1:]).sum(axis=0)
    assert model.labels.tolist() == [1, 7, 17] and not model.offsets.any()
    assert np.abs(scaled_gradients).max() < 2e-3


@pytest.mark.parametrize("kind", FITTERS)
def test_saved_model_generalises_to_unseen_subject(spark, tmp_path, kind):
    rows = generate_session_rows(subjects=(1, 2, 3, 4))
    train_model(
        make_readings(spark, [row for row in rows if row[0] != 4]), str(tmp_path), kind
    )
    test_df = make_readings(
        spark, [row for row in rows if row[0] == 4] + [(None, None)]
    )
    predictions = ActivityModel.load(spark, str(tmp_path)).predict(test_df).collect()
    assert {row.predicted_activity for row in predictions} == {2, 9, 24}
    assert (
        np.mean([row.predicted_activity == row.activity for row in predictions]) > 0.9
    )


@pytest.mark.parametrize("kind", FITTERS)
@pytest.mark.parametrize(
    ("activity", "expected"), [(9, [(9,)] * 2), (0, [])], ids=["one", "none"]
)
def test_training_handles_single_class_or_no_labels(
    spark, tmp_path, kind, activity, expected
):
    readings_df = make_readings(spark, [(1, activity, 1.0), (1, activity, 2.0)])
    train_model(readings_df, str(tmp_path), kind)
    predictions_df = ActivityModel.load(spark, str(tmp_path)).predict(readings_df)
    assert collect_sorted_rows(predictions_df, "predicted_activity") == expected


def test_forest_is_deterministic_and_exports_all_nodes(spark, tmp_path):
    readings_df = make_readings(
        spark, generate_session_rows(activities=ACTIVITIES, each=4)
    )
    for name in ("first", "second"):
        train_model(readings_df, f"{tmp_path}/{name}", "forest")
    first_df, second_df = (
        read_forest_nodes(spark, f"{tmp_path}/{name}") for name in ("first", "second")
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    nodes = {(node.tree_no, node.node_id): node for node in first_df.collect()}

    def measure_depth(tree_no, node_id):
        node = nodes.pop((tree_no, node_id))
        assert (
            node.is_leaf == (node.feature not in FEATURES) == (node.threshold is None)
        )
        children = [] if node.is_leaf else [node.left_child, node.right_child]
        return max((1 + measure_depth(tree_no, child) for child in children), default=0)

    assert [measure_depth(tree_no, 0) for tree_no in range(3)] == [
        4,
        4,
        4,
    ] and not nodes


def test_forest_is_independent_of_partitioning_and_parallelism(
    spark, medium_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(validation, "EXAMPLES_PER_TASK", 500)
    readings_df = spark.read.parquet(f"{medium_tables}/sensor_readings.parquet")
    forests = []
    for n_partitions, parallelism in ((1, 2), (3, 2), (3, 64)):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        output_dir = f"{tmp_path}/{n_partitions}-{parallelism}"
        readings_df.repartition(n_partitions).write.parquet(f"{output_dir}/readings")
        train_model(spark.read.parquet(f"{output_dir}/readings"), output_dir, "forest")
        forests.append(collect_sorted_rows(read_forest_nodes(spark, output_dir)))
    assert forests[0] == forests[1] == forests[2]


@pytest.mark.parametrize(
    ("kind", "scope"), [("logistic", "train"), ("bayes", "all"), ("bayes", "train")]
)
def test_folds_exclude_held_out_subject_from_training(spark, monkeypatch, kind, scope):
    monkeypatch.setattr(validation, "FOLDS_PER_PAGE", 2)
    monkeypatch.setattr(validation, "EXAMPLES_PER_TASK", 30)
    rows = [row for row in generate_session_rows() if row[1] != 9 or row[0] == 2]
    with ExampleSet(make_readings(spark, rows)) as examples:
        folds_df = leave_one_subject_out(examples, kind, scope)
    # The mean error weights all folds equally, regardless of size.
    expected = [(1, 60, 24, 0, 0), (2, 48, 36, 12, 1 / 3), (3, 60, 24, 0, 0)]
    assert collect_sorted_rows(folds_df) == [
        pytest.approx((*fold, 1 / 9)) for fold in expected
    ]


def test_training_and_validation_scale_to_many_subjects(spark, tmp_path):
    rows = generate_session_rows(subjects=range(10_050), activities=(2, 9), each=1)
    readings_df = make_readings(spark, rows).withColumn(
        "reading_id", monotonically_increasing_id()
    )
    readings_df.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    data_dir = str(tmp_path)
    for fit in (sensors.activity_logistic_fit, sensors.activity_bayes_fit):
        assert set(
            collect_sorted_rows(fit(spark, data_dir), "label", "n_examples")
        ) == {(1, 10_050), (7, 10_050)}
    assert not sensors.activity_forest_fit(spark, data_dir).isEmpty()
    folds = collect_sorted_rows(sensors.activity_bayes_validation(spark, data_dir))
    assert folds == [(subject, 20_098, 2, 0, 0, 0) for subject in range(10_050)]
    confusion_df = sensors.activity_confusion(spark, data_dir)
    assert collect_sorted_rows(confusion_df) == [
        (1, 1, 10_050, 0, 0),
        (7, 7, 10_050, 0, 0),
    ]


def test_single_subject_produces_no_folds(spark, tmp_path):
    readings_df = make_readings(spark, generate_session_rows(subjects=[1]))
    assert select_model(readings_df, str(tmp_path)).isEmpty()
    with ExampleSet(readings_df) as examples:
        assert validation.confusion(
            validation.held_out_bayes_predictions(examples)
        ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        sensors.activity_validation_from_files,
        sensors.activity_logistic_fit,
        sensors.activity_logistic_predict,
        sensors.activity_forest_fit,
        sensors.stream_activity_scoring,
    ],
)
def test_empty_input_produces_empty_result(spark, empty_tables, query):
    assert query(spark, empty_tables).isEmpty()


def test_job_reruns_only_incomplete_folds_for_selected_subjects(
    spark, tmp_path, monkeypatch
):
    logs = {f"subject{subject}.dat": "" for subject in (1, 2, 3, 4)}
    for subject, activity, *values in generate_session_rows(subjects=(1, 2, 3, 4)):
        logs[f"subject{subject}.dat"] += make_sensor_line(activity, values) + "\n"
    input_dir = write_files(tmp_path / "in", logs)
    output_dir = f"{tmp_path}/out"
    held_out_subjects = []

    def fit_and_fail_once_on_last_fold(train_df):
        (held_out,) = {1, 2, 3} ^ {
            row.subject for row in train_df.select("subject").collect()
        }
        held_out_subjects.append(held_out)
        if held_out == 3 and held_out_subjects.count(3) == 1:
            raise InterruptedError
        return fit_logistic(train_df)

    monkeypatch.setitem(FITTERS, "logistic", fit_and_fail_once_on_last_fold)
    with pytest.raises(InterruptedError):
        cross_validate_files(spark, input_dir, output_dir, subjects=[1, 2, 3])
    folds_df = cross_validate_files(spark, input_dir, output_dir, subjects=[3, 1, 2, 1])
    assert sorted(held_out_subjects) == [1, 2, 3, 3]
    expected_means = pytest.approx(
        np.mean(generate_session_rows(subjects=(1, 2, 3, 4)), axis=0)[2:], abs=1e-9
    )
    assert collect_sorted_rows(folds_df) == [
        (subject, 72, 36, 0, 0.0, 0.0, expected_means) for subject in (1, 2, 3)
    ]


def test_model_selection_on_held_out_subjects(spark, medium_tables, tmp_path):
    readings_df = spark.read.parquet(f"{medium_tables}/sensor_readings.parquet")
    summary = {
        row.model: row for row in select_model(readings_df, str(tmp_path)).collect()
    }
    assert summary["logistic"].mean_error < 0.25 and summary["forest"].mean_error < 0.8
    assert [name for name, row in summary.items() if row.is_best] == ["logistic"]
    assert ActivityModel.load(spark, f"{tmp_path}/model").kind == "logistic"
    assert (
        spark.read.parquet(f"{tmp_path}/fold_errors").count()
        == 3 * summary["bayes"].n_folds
    )


def test_logistic_fit_has_near_optimal_loss_and_low_error(spark, medium_tables):
    weights = np.zeros((len(ACTIVITIES), len(FEATURES)))
    for label, feature, _, coefficient in sensors.activity_logistic_fit(
        spark, medium_tables
    ).collect():
        weights[label, FEATURES.index(feature)] = coefficient
    examples = sensors.activity_examples(spark, medium_tables).collect()
    labels = np.array([example.label for example in examples])
    logits = np.array([example.features for example in examples]) @ weights.T
    losses = np.logaddexp.reduce(logits[:, np.unique(labels)], axis=1) - np.choose(
        labels, logits.T
    )
    # Cross-entropy loss is non-negative, so this is within 0.2 of the minimum.
    assert losses.mean() < 0.2
    predictions_df = sensors.activity_logistic_predict(spark, medium_tables).dropna()
    assert validation.classification_error(predictions_df).first().test_error < 0.15


def test_predictions_are_consistent_with_exported_coefficients(spark, odd_tables):
    weights = {}
    coefficients_df = sensors.activity_logistic_fit(spark, odd_tables)
    for label, feature, _, coefficient in coefficients_df.collect():
        weights.setdefault(label, np.zeros(31))[FEATURES.index(feature)] = coefficient
    predictions_df = sensors.activity_logistic_predict(spark, odd_tables)
    predicted_labels = dict(
        collect_sorted_rows(predictions_df, "reading_id", "predicted_label")
    )
    assert len(predicted_labels) == sensors.select_channels(spark, odd_tables).count()
    for example in sensors.activity_examples(spark, odd_tables).collect():
        logits = {label: weights[label] @ example.features for label in sorted(weights)}
        assert (
            predicted_labels[example.reading_id]
            == max(logits, key=logits.get)
            == example.label
        )


@pytest.mark.parametrize(
    ("query", "bound"),
    [
        (sensors.activity_validation_from_files, 0.55),
        (sensors.activity_validation_subjects, 0.55),
        (sensors.activity_validation_leak_free, 0.55),
        (sensors.activity_forest_validation, 0.9),
    ],
)
def test_held_out_error_is_below_random_baseline_on_small_dataset(
    spark, small_tables, query, bound
):
    folds = query(spark, small_tables).collect()
    assert {fold.n_train + fold.n_test for fold in folds} == {
        sum(fold.n_test for fold in folds)
    }
    assert folds[0].mean_error == pytest.approx(
        np.mean([fold.test_error for fold in folds])
    )
    assert folds[0].mean_error < bound
