"""Queries for group statistics and one-way analysis of variance (ANOVA)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from fourfold.jobs.anova import analyse_files
from fourfold.operators import anova, moments
from fourfold.operators.blocks import Axis, filter_valid_ratings
from fourfold.operators.features import feature_name, unpivot_features, filter_labels
from fourfold.operators.unequal_variances import unequal_variance_tests
from fourfold.plans.staging import stage_text_files, replay_lines, replay_rows
from fourfold.sources.sensor_layout import FEATURES
from fourfold.sources.tables import load_table
from fourfold.streaming import anova as streaming


def anova_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ANOVA on the observation files and return one row, including the invalid line count."""
    return analyse_files(spark, *stage_text_files(spark, data_dir, "observation_lines"))


def anova_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the mean event value differs by event type."""
    return anova.one_way_anova(
        load_table(spark, data_dir, "events"), "event_type", "value"
    )


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and sum of squares of the values per event type."""
    return moments.group_moments(
        load_table(spark, data_dir, "events"), ["event_type"], "value"
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sums, mean and population variance per study and group."""
    observations = load_table(spark, data_dir, "observations")
    return moments.group_stats(observations, ["study_id", "grp"], "value")


def variance_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's effect and its within- and between-group sums of squares, per study."""
    observations = load_table(spark, data_dir, "observations")
    return anova.variance_decomposition(observations, "grp", "value", by=["study_id"])


def anova_by_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a separate ANOVA for each study in a single pass."""
    observations = load_table(spark, data_dir, "observations")
    return anova.one_way_anova(observations, "grp", "value", by=["study_id"])


def anova_pairwise_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run overall and pairwise significance tests per study, correcting for multiple comparisons."""
    observations = load_table(spark, data_dir, "observations")
    return anova.pairwise_tests(observations, "grp", "value", by=["study_id"])


def anova_unequal_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each study for equal group variances, and for equal means allowing unequal variances."""
    observations = load_table(spark, data_dir, "observations")
    return unequal_variance_tests(observations, "grp", "value", by=["study_id"])


def anova_features_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 31 sensor features by how well they separate the target activities (F-statistic)."""
    readings = filter_labels(load_table(spark, data_dir, "sensor_readings"))
    feature_values = unpivot_features(readings, ["activity"])
    results = anova.one_way_anova(
        feature_values, "activity", "value", by=["feature_no"]
    )
    results = anova.fill_missing_tests(results, "feature_no", range(len(FEATURES)))
    ranking_expr = "array_sort(collect_list(struct(f_stat IS NULL, -f_stat, struct(*) AS test))).test"
    ranked_df = results.selectExpr(f"{ranking_expr} AS tests").select(
        posexplode("tests")
    )
    ranked_df = ranked_df.selectExpr("col.*", "pos + 1 AS f_rank")
    return ranked_df.select(feature_name(), "*").drop("feature_no")


def anova_subject_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each activity and feature for subject effects, which hurt classifier generalisation."""
    readings = filter_labels(load_table(spark, data_dir, "sensor_readings"))
    feature_values = unpivot_features(readings, ["activity", "subject"])
    results = anova.one_way_anova(
        feature_values, "subject", "value", by=["activity", "feature_no"]
    )
    return results.select("activity", feature_name(), *results.columns[2:])


def anova_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the between-user and between-item variation in rating scores."""
    scores = filter_valid_ratings(load_table(spark, data_dir, "ratings")).selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (factor, id)", "score"
    )
    results = anova.one_way_anova(scores, "id", "score", by=["factor"])
    return anova.fill_missing_tests(results, "factor", [axis.value for axis in Axis])


def stream_anova_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``anova_from_files`` incrementally as the files arrive."""
    output_dir = replay_lines(
        spark, data_dir, "observation_lines", streaming.start_anova
    )
    return streaming.current_anova(spark, output_dir)


def stream_daily_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming ANOVA per study and UTC day, updating past days when late rows arrive."""
    output_dir = replay_rows(
        spark, data_dir, "observations", streaming.start_daily_anova
    )
    return streaming.current_daily_anova(spark, output_dir)
