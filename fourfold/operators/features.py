"""Feature preparation: convert sensor readings into labelled examples.

Null, NaN and infinite feature values are treated as missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, posexplode_outer

from fourfold.execution import checkpoint_df
from fourfold.functions.numbers import double_array_literal, finite_or_null
from fourfold.sources.sensor_layout import ACTIVITIES, FEATURES, FIELDS

_ACTIVITY_LIST = ", ".join(map(str, ACTIVITIES))


def select_channels(readings: DataFrame) -> DataFrame:
    """Drop the sensor log fields that are neither the activity nor a feature."""
    return readings.drop(
        *(name for name in FIELDS if name not in ("activity", *FEATURES))
    )


def filter_labels(readings: DataFrame) -> DataFrame:
    """Keep readings whose activity is in ``ACTIVITIES``."""
    return readings.filter(f"activity IN ({_ACTIVITY_LIST})")


def encode_labels(readings: DataFrame) -> DataFrame:
    """Add ``label``, the activity's index in ``ACTIVITIES``, or null if it is not listed.

    The encoding does not depend on which activities appear in the data.
    """
    position_sql = f"array_position(array({_ACTIVITY_LIST}), activity)"
    return readings.withColumn("label", F.expr(f"int(nullif({position_sql}, 0) - 1)"))


def decode_label(label_col: str) -> Column:
    """Map a label back to its activity code."""
    return get(F.expr(f"array({_ACTIVITY_LIST})"), label_col)


def filter_labelled_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null subject and an activity in ``ACTIVITIES``, and add ``label``."""
    return encode_labels(filter_labels(readings).filter("subject IS NOT NULL"))


def assemble_features(readings: DataFrame) -> DataFrame:
    """Replace the channel columns with a ``features`` array, using null for missing values."""
    values_sql = ", ".join(map(finite_or_null, FEATURES))
    return select_channels(readings).selectExpr(
        f"* EXCEPT ({', '.join(FEATURES)})", f"array({values_sql}) AS features"
    )


def impute_means(assembled: DataFrame, means: Sequence[float]) -> DataFrame:
    """Impute missing values in ``features`` with the given per-feature means."""
    imputed_sql = f"zip_with(features, {double_array_literal(means)}, (x, mean) -> coalesce(x, mean))"
    return assembled.withColumn("features", F.expr(imputed_sql))


def abs_features(examples: DataFrame) -> DataFrame:
    """Make every feature non-negative, as multinomial naive Bayes requires."""
    return examples.withColumn("features", F.expr("transform(features, x -> abs(x))"))


def build_examples(readings: DataFrame, means: Sequence[float]) -> DataFrame:
    """Build labelled examples with mean-imputed ``features``."""
    return impute_means(
        assemble_features(filter_labelled_readings(readings)), means
    ).drop("activity")


def unpivot_features(readings: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per reading and feature: ``feature_no`` and ``value``, null if missing."""
    # With a non-outer explode, Spark would build each array a second time to check if it is empty.
    return assemble_features(readings).select(
        *id_cols, posexplode_outer("features").alias("feature_no", "value")
    )


def feature_name() -> Column:
    """Map ``feature_no`` to its column name, aliased as ``feature``."""
    names_sql = ", ".join(f"'{name}'" for name in FEATURES)
    return F.expr(f"get(array({names_sql}), feature_no) AS feature")


def feature_means(readings: DataFrame) -> DataFrame:
    """Return each feature's non-missing count and mean (null if all values are missing)."""
    value_exprs = map(finite_or_null, FEATURES)
    stats_sql = ", ".join(
        f"struct(count({expr}) AS n, avg({expr}) AS mean)" for expr in value_exprs
    )
    return (
        readings.selectExpr(f"array({stats_sql}) AS means")
        .selectExpr("posexplode(means) AS (feature_no, own)")
        .select(
            feature_name(), "feature_no", col("own.n").alias("n_observed"), "own.mean"
        )
    )


def compute_fill_values(readings: DataFrame) -> list[float]:
    """Return the means in feature order, using 0 for features with no observed values."""
    means = readings.selectExpr(
        *(f"avg({finite_or_null(name)})" for name in FEATURES)
    ).first()
    return [mean or 0.0 for mean in means]


def missing_counts(readings: DataFrame) -> DataFrame:
    """Count missing values by subject and feature, with the overall total on each row."""
    counts = (
        unpivot_features(readings, ["subject"])
        .groupBy("subject", "feature_no")
        .agg(
            F.expr("count(*) AS n_rows"), F.expr("count_if(value IS NULL) AS n_missing")
        )
    )
    counts = checkpoint_df(counts)
    total = counts.agg(F.sum("n_missing")).scalar().alias("total_missing")
    return counts.select("subject", feature_name(), "n_rows", "n_missing", total)


def label_counts(readings: DataFrame) -> DataFrame:
    """Count examples by subject and activity, with each count's share of the subject's total."""
    counts = (
        filter_labelled_readings(readings)
        .groupBy("subject", "activity", "label")
        .agg(count("*").alias("n"))
    )
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("subject"))
    )
