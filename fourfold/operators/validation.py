"""Evaluate classifiers on unseen subjects with leave-one-subject-out cross-validation."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fourfold.execution import (
    checkpoint_df,
    run_concurrently,
    new_scratch_path,
    create_small_df,
)
from fourfold.operators import features
from fourfold.operators.classifiers import FITTERS, class_sums, predict_from_sums
from fourfold.operators.lookup import lookup_join
from fourfold.operators.numbering import add_row_numbers
from fourfold.sources import folders

IMPUTE_SCOPES = ("all", "train")
EXAMPLES_PER_TASK = 200_000
# Page size for collecting individually fitted folds and writing their results.
FOLDS_PER_PAGE = 256

_ERRORS = "subject bigint, n_test bigint, n_wrong bigint, test_error double"


class ExampleSet:
    """Labelled examples built from sensor readings, cached for repeated model fitting.

    ``rows`` is not yet imputed, and ``fill_means`` is computed from all readings, labelled or not.
    ``subjects`` filters the examples for both training and testing. Exiting a ``with`` block
    unpersists the cache.

    Spark's random forest samples per partition. For reproducibility, the partitioning, row order
    and fill values depend only on the data, not on the file layout or the number of cores.
    """

    def __init__(self, readings: DataFrame, subjects: Sequence[int] | None = None):
        self.spark = readings.sparkSession
        # Round to 12 significant digits; the rest depend on Spark's summation order.
        self.fill_means = [
            float(f"{mean:.12g}") for mean in features.compute_fill_values(readings)
        ]
        selected = (
            readings
            if subjects is None
            else readings.filter(col("subject").isin(*subjects))
        )
        examples = features.assemble_features(
            features.filter_labelled_readings(selected)
        )
        self.size, min_subject, max_subject = examples.selectExpr(
            "count(*)", "min(subject)", "max(subject)"
        ).first()
        self.has_folds = min_subject != max_subject
        self.partitions = max(2, math.ceil(self.size / EXAMPLES_PER_TASK))
        columns = ["subject", "label", "features"]
        partition_keys = ["reading_id"] if "reading_id" in readings.columns else columns
        partitioned = examples.repartition(self.partitions, *partition_keys).select(
            columns
        )
        self.rows = partitioned.sortWithinPartitions(columns).persist()
        self.fingerprint = self.rows.selectExpr(
            "string(sum(decimal(hash(*))))"
        ).first()[0]

    def __enter__(self) -> "ExampleSet":
        return self

    def __exit__(self, *exc_info) -> None:
        self.rows.unpersist()

    def filled(self) -> DataFrame:
        return features.impute_means(self.rows, self.fill_means)


def union_groups(tables: Iterable[DataFrame]) -> DataFrame:
    """Union per-subject tables by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, tables)


def holdout_split(examples: DataFrame, held_out: int) -> tuple[DataFrame, DataFrame]:
    """Split the examples into training and test sets for one held-out subject."""
    is_test = col("subject") == held_out
    return examples.filter(~is_test), examples.filter(is_test)


def subject_folds(examples: DataFrame) -> DataFrame:
    """Replicate examples per fold, adding the ``held_out`` subject and the train/test ``side``."""
    subjects = examples.selectExpr("subject AS held_out").distinct()
    folds = add_row_numbers(subjects, ["held_out"], "fold")
    replicated = examples.selectExpr(
        "*", f"explode(sequence(0L, {max(folds.count() - 1, 0)})) AS fold"
    )
    joined = lookup_join(
        replicated, folds, ["fold"], usage=folds.withColumn("freq", lit(1))
    )
    side = expr("if(held_out = subject, 'test', 'train') AS side")
    return joined.select("held_out", *examples.columns, side)


def _leave_one_out_sums(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Replace each subject's ``value_col`` with the sum over other subjects with the same ``keys``.

    Subtracting from the total would let an outlier leak into its own fold through rounding error,
    so the largest-magnitude value is kept separate from the sum of the rest. ``df`` must be
    materialized, and the key cardinality must not grow with the data.
    """
    keys = list(keys)
    is_largest = col("subject") == col("top.subject")
    largest = F.max(
        struct(F.abs(value_col).alias("size"), "subject", col(value_col).alias("value"))
    )
    with_largest = df.join(broadcast(df.groupBy(keys).agg(largest.alias("top"))), keys)
    remaining_sums = with_largest.groupBy(keys).agg(
        F.sum(when(is_largest, 0).otherwise(col(value_col))).alias("rest")
    )
    others_sum = col("rest") + when(is_largest, 0).otherwise(
        col("top.value") - col(value_col)
    )
    return (
        with_largest.join(broadcast(remaining_sums), keys)
        .withColumn(value_col, others_sum)
        .select(df.columns)
    )


def fold_feature_means(examples: DataFrame) -> DataFrame:
    """Compute each feature's count and mean per fold, excluding the ``held_out`` subject."""
    sums = (
        examples.selectExpr(
            "subject", "posexplode_outer(features) AS (feature_no, value)"
        )
        .groupBy("subject", "feature_no")
        .agg(count("value").alias("n"), zeroifnull(F.sum("value")).alias("total"))
    )
    for value_col in ("n", "total"):
        sums = _leave_one_out_sums(checkpoint_df(sums), ["feature_no"], value_col)
    return sums.selectExpr(
        "subject AS held_out",
        "feature_no",
        "n AS n_observed",
        "try_divide(total, n) AS mean",
    )


def leave_one_subject_out(
    examples: ExampleSet,
    classifier: str = "logistic",
    impute_scope: str = "all",
    progress_path: str | None = None,
) -> DataFrame:
    """Run leave-one-subject-out cross-validation. Fewer than two subjects produce no folds.

    Returns one row per fold with ``subject``, ``n_train``, ``n_test``, ``n_wrong``, ``test_error``
    and ``mean_error``, the unweighted mean across folds. ``impute_scope`` selects the source of the
    fill values: ``all`` readings, or only the fold's ``train`` rows. Completed folds are
    checkpointed under ``progress_path`` and skipped on resume.
    """
    if classifier not in FITTERS or impute_scope not in IMPUTE_SCOPES:
        raise ValueError(
            f"Choose a classifier from {list(FITTERS)}, a scope from {IMPUTE_SCOPES}."
        )
    if not examples.has_folds:
        errors = create_small_df(examples.spark, [], _ERRORS)
    elif classifier == "bayes" and impute_scope == "all":
        predictions = held_out_bayes_predictions(examples)
        errors = checkpoint_df(classification_error(predictions, ["subject"]))
    else:
        errors = _fit_each_fold(examples, classifier, impute_scope, progress_path)
    return errors.select(
        "subject",
        (examples.size - col("n_test")).alias("n_train"),
        *errors.columns[1:],
        errors.agg(avg("test_error")).scalar().alias("mean_error"),
    )


def _fit_each_fold(
    examples: ExampleSet, classifier: str, impute_scope: str, progress_path: str | None
) -> DataFrame:
    spark = examples.spark
    if impute_scope == "train":
        ordered_means_sql = "sort_array(collect_list(struct(feature_no, zeroifnull(mean) AS mean))).mean"
        by_fold = fold_feature_means(examples.rows).groupBy(
            col("held_out").alias("subject")
        )
        folds = by_fold.agg(expr(ordered_means_sql).alias("means"))
    else:
        folds = (
            examples.rows.select("subject").distinct().withColumn("means", lit(None))
        )
    if progress_path:
        settings = {"classifier": classifier, "impute_scope": impute_scope}
        folders.bind_folder_to_settings(
            spark, progress_path, {"examples": examples.fingerprint, **settings}
        )

    def run_fold(fold: Row) -> list:
        checkpoint_path = (
            progress_path and f"{progress_path}/subject{fold.subject}.json"
        )
        if checkpoint_path and folders.exists(spark, checkpoint_path):
            return [fold.subject, *folders.read_json(spark, checkpoint_path).values()]
        imputed = features.impute_means(
            examples.rows, fold.means or examples.fill_means
        )
        train, test = holdout_split(imputed, fold.subject)
        errors = classification_error(FITTERS[classifier](train).predict(test)).first()
        if checkpoint_path:
            folders.write_json(spark, checkpoint_path, errors.asDict())
        return [fold.subject, *errors]

    results_path = new_scratch_path(spark, "fold-errors")
    for page in _paginate_folds(checkpoint_df(folds)):
        rows = run_concurrently(spark, run_fold, page, examples.partitions)
        create_small_df(spark, rows, _ERRORS).coalesce(1).write.parquet(
            results_path, "append"
        )
    return spark.read.schema(_ERRORS).parquet(results_path)


def _paginate_folds(folds: DataFrame) -> Iterator[list[Row]]:
    remaining = folds
    while page := remaining.orderBy("subject").take(FOLDS_PER_PAGE):
        yield page
        remaining = folds.filter(col("subject") > page[-1].subject)


def held_out_bayes_predictions(examples: ExampleSet) -> DataFrame:
    """Predict each example's label with a naive Bayes model trained on all other subjects.

    The model depends only on sums, so one pass builds a table of all fold models and a second pass
    cogroups it with the examples by subject. Large subjects are split into salted buckets, with
    the model replicated to each bucket.
    """
    imputed = examples.filled()
    output_template = imputed.withColumn("predicted_label", col("label"))
    if not examples.has_folds:
        return output_template.filter(lit(False))
    subject_sums = checkpoint_df(class_sums(imputed, ["subject"]))
    sizes = subject_sums.groupBy("subject").agg(expr("bigint(sum(sums[0])) AS freq"))
    sizes = sizes.withColumn("pieces", ceil(col("freq") / EXAMPLES_PER_TASK))

    # Each fold's model must also cover labels that are missing from its held-out subject.
    labels = lit(
        [label for (label,) in subject_sums.select("label").distinct().collect()]
    )
    subject_labels = sizes.select("subject", "pieces", explode(labels).alias("label"))
    sums = coalesce("sums", array_repeat(lit(0.0), len(examples.fill_means) + 1))
    exploded_sums = subject_labels.join(
        subject_sums, ["subject", "label"], "left"
    ).select(*subject_labels.columns, posexplode(sums))
    models = (
        _leave_one_out_sums(checkpoint_df(exploded_sums), ["label", "pos"], "col")
        .groupBy(subject_labels.columns)
        .agg(expr("sort_array(collect_list(struct(pos, col))).col AS sums"))
        .selectExpr(
            "subject", "explode(sequence(0, pieces - 1)) AS piece", "label", "sums"
        )
    )

    # The cached rows have a deterministic order, so a retried task generates the same ids.
    numbered = imputed.withColumn("piece", monotonically_increasing_id())
    salted = lookup_join(numbered, sizes.drop("freq"), ["subject"], usage=sizes)
    salted = salted.select(*imputed.columns, expr("piece % pieces AS piece"))
    cogrouped = salted.groupBy("subject", "piece").cogroup(
        models.groupBy("subject", "piece")
    )
    schema = output_template.withColumn("piece", lit(None).cast("long")).schema
    return cogrouped.applyInArrow(predict_from_sums, schema).drop("piece")


def classification_error(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n_test``, error count ``n_wrong`` and error rate ``test_error``."""
    return (
        predictions.groupBy(*by)
        .agg(
            expr("count(*) AS n_test"),
            expr("count_if(label != predicted_label) AS n_wrong"),
        )
        .withColumn("test_error", try_divide("n_wrong", "n_test"))
    )


def confusion(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix, with error rates per true label and overall."""
    counts = checkpoint_df(
        predictions.groupBy("label", "predicted_label").agg(count("*").alias("n"))
    )
    n_wrong = expr("sum(if(label != predicted_label, n, 0))")
    label_window = Window.partitionBy("label")
    return counts.withColumns(
        {
            "label_error": n_wrong.over(label_window) / F.sum("n").over(label_window),
            "pooled_error": counts.agg(n_wrong / F.sum("n")).scalar(),
        }
    )
