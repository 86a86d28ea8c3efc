from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from fourfold.execution import create_small_df
from fourfold.operators.blocks import Axis
from fourfold.plans import feeds, sensors
from fourfold.sources import folders
from fourfold.sources.feeds import QUARANTINE
from fourfold.sources.sensor_layout import ACTIVITIES
from fourfold.sources.tables import SCHEMAS, stream_table
from fourfold.sources.text_files import stream_lines
from fourfold.streaming import anova, block_means, word_counts
from fourfold.streaming.sink import get_commit_log
from tests.support import NAN, collect_sorted_rows, write_files


@pytest.fixture(params=["before", "after"])
def crash_around_second_commit(request, monkeypatch):
    """Fail the query once, just before or just after its second micro-batch is committed."""
    original_write_json = folders.write_json
    calls = []

    def write_and_crash(*args):
        calls.append(args)
        if len(calls) != 2 or request.param == "after":
            original_write_json(*args)
        if len(calls) == 2:
            raise InterruptedError

    monkeypatch.setattr(folders, "write_json", write_and_crash)


def run_with_crash_recovery(spark, start_query, files, output_dir):
    with pytest.raises(StreamingQueryException):
        start_query(
            stream_lines(spark, files, files_per_batch=1), output_dir
        ).awaitTermination()
    start_query(
        stream_lines(spark, files, files_per_batch=1), output_dir
    ).awaitTermination()
    assert get_commit_log(spark, output_dir).versions == [0, 1, 2]


@pytest.mark.usefixtures("crash_around_second_commit")
def test_anova_processes_rows_exactly_once_after_crash(spark, tmp_path):
    contents = {"1": "a,1\nb,4\nbad", "2": "a,2\nc,8\nbad", "3": "a,3\nb,6\nbad"}
    files = write_files(tmp_path / "in", contents)
    output_dir = f"{tmp_path}/out"
    run_with_crash_recovery(spark, anova.start_anova, files, output_dir)
    assert collect_sorted_rows(anova.current_anova(spark, output_dir)) == [
        pytest.approx((3, 6, 4, 30, 11.25, 3))
    ]
    quarantine_df = get_commit_log(spark, output_dir).read(QUARANTINE)
    assert collect_sorted_rows(quarantine_df, "file_name") == [("1",), ("2",), ("3",)]


@pytest.mark.usefixtures("crash_around_second_commit")
def test_words_are_counted_exactly_once_after_crash(spark, tmp_path):
    contents = {"1": "a A b", "2": "a a c", "3": "a a b"}
    files = write_files(tmp_path / "in", contents)
    output_dir = f"{tmp_path}/out"
    run_with_crash_recovery(spark, word_counts.start_word_counts, files, output_dir)
    expected = [("a", 6, True), ("b", 2, False), ("c", 1, False)]
    assert (
        collect_sorted_rows(word_counts.current_word_counts(spark, output_dir))
        == expected
    )


def test_rejects_committed_batches_with_missing_checkpoint(spark, tmp_path):
    with get_commit_log(spark, f"{tmp_path}/out").commit(0):
        lines_df = stream_lines(spark, write_files(tmp_path / "in", {"1": "a"}))
    with pytest.raises(ValueError, match="checkpoint is gone"):
        word_counts.start_word_counts(lines_df, f"{tmp_path}/out")


@pytest.mark.parametrize(
    ("kind", "zone"), [("timestamp_ntz", None), ("timestamp", UTC)]
)
def test_late_arriving_row_updates_only_its_utc_day(spark, tmp_path, kind, zone):
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    schema = SCHEMAS["observations"].replace("timestamp_ntz", kind)
    march = datetime(2024, 3, 1, 23, 59, tzinfo=zone)
    june = datetime(2024, 6, 1, tzinfo=zone)
    on_time_rows = [(1, "a", 1.0, march), (1, "b", 5.0, march), (1, "a", 0.0, june)]
    for batch in (on_time_rows, [(1, "a", 3.0, march)]):
        create_small_df(spark, batch, schema).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        anova.start_daily_anova(stream_df, output_dir).awaitTermination()
    updated_row = (1, date(2024, 3, 1), 2, 3, 2.0, 6.0, 3.0)
    assert collect_sorted_rows(
        get_commit_log(spark, output_dir).read(anova.DAILY_RESULTS, [1])
    ) == [updated_row]
    unchanged_row = (1, date(2024, 6, 1), 1, 1, 0.0, 0.0, None)
    assert collect_sorted_rows(anova.current_daily_anova(spark, output_dir)) == [
        updated_row,
        unchanged_row,
    ]


def test_invalid_ratings_are_quarantined(spark, tmp_path):
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    invalid_rows = [(2, 1, 3.0), (1, None, 3.0), (1, 1, None), (1, 1, NAN)]
    rows = [(*row, None) for row in [(1, 1, 2.0), (1, 1, 4.0), *invalid_rows]]
    create_small_df(spark, rows, SCHEMAS["ratings"]).write.parquet(input_dir)
    clusters = {
        a: create_small_df(spark, [(1, 5)], f"{a.id} bigint, {a.cluster} int")
        for a in Axis
    }
    stream_df = stream_table(spark, input_dir, "ratings")
    block_means.start_block_means(stream_df, output_dir, clusters).awaitTermination()
    assert collect_sorted_rows(block_means.current_block_means(spark, output_dir)) == [
        (5, 5, 2, 3.0, 2.0)
    ]
    assert get_commit_log(spark, output_dir).read(
        block_means.REJECTED_RATINGS
    ).count() == len(invalid_rows)


def test_valid_sensor_lines_are_scored_exactly_once(spark, small_tables):
    summary_df = sensors.stream_activity_scoring(spark, small_tables)
    expected_df = (
        feeds.read_sensor_files(spark, small_tables)
        .groupBy("subject", "activity")
        .count()
    )
    assert collect_sorted_rows(
        summary_df, "subject", "activity", "n"
    ) == collect_sorted_rows(expected_df)
    for _, activity, n, prediction_counts, n_wrong in summary_df.collect():
        assert len(prediction_counts) == 18 and sum(prediction_counts) == n
        is_target_activity = activity in ACTIVITIES
        assert n_wrong == (
            n - prediction_counts[ACTIVITIES.index(activity)]
            if is_target_activity
            else None
        )
    assert summary_df.dropna().selectExpr("sum(n_wrong) / sum(n)").first()[0] < 0.4
