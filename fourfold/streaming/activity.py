"""Streaming activity classification for sensor logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from fourfold.jobs.activity_model import ActivityModel
from fourfold.operators.features import encode_labels
from fourfold.sources.commits import Commit, Table
from fourfold.sources.feeds import (
    QUARANTINE,
    parse_sensor_logs,
    split_valid_and_rejected,
)
from fourfold.sources.sensor_layout import ACTIVITIES
from fourfold.streaming.sink import get_commit_log, start_commit_sink

PREDICTIONS = Table(
    "predictions",
    "file_name string, subject bigint, activity int, label int, predicted_label int, "
    "predicted_activity int",
)
TALLY = Table("tally", "subject bigint, activity int, predicted_label int, n bigint")


def start_scoring(
    lines: DataFrame, output: str, model_path: str, every: str | None = None
) -> StreamingQuery:
    """Append the saved model's prediction for each valid line and quarantine invalid lines."""
    model = ActivityModel.load(lines.sparkSession, model_path)

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        with split_valid_and_rejected(parse_sensor_logs(batch_df)) as (
            readings,
            rejected_lines,
        ):
            commit.write(QUARANTINE, rejected_lines)
            predictions = commit.write(PREDICTIONS, model.predict(readings))
        group_keys = ["subject", "activity", "predicted_label"]
        counts = commit.log.latest(TALLY).union(predictions.select(*group_keys, lit(1)))
        commit.write(TALLY, counts.groupBy(group_keys).agg(F.sum("n").alias("n")))

    return start_commit_sink(lines, output, write_batch, every)


def current_tally(spark: SparkSession, output: str) -> DataFrame:
    """Return predicted label counts and misclassification counts per subject and recorded activity.

    ``n_wrong`` is null for activities that are not in ``ACTIVITIES``.
    """
    labels = range(len(ACTIVITIES))
    count_exprs = ", ".join(
        f"sum(if(predicted_label = {label}, n, 0))" for label in labels
    )
    counts = (
        get_commit_log(spark, output)
        .latest(TALLY)
        .groupBy("subject", "activity")
        .agg(expr("sum(n) AS n"), expr(f"array({count_exprs}) AS predicted_counts"))
    )
    n_wrong_expr = "n - get(predicted_counts, label) AS n_wrong"
    return encode_labels(counts).selectExpr(*counts.columns, n_wrong_expr)
