"""Tests for commits, upserts, and the guarantee never to overwrite or delete another run's data."""

from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fourfold.execution import create_small_df
from fourfold.operators.merging import upsert_increments, merge_into
from fourfold.sources import commits
from fourfold.sources.commits import CommitLog, Table
from fourfold.sources.folders import bind_folder_to_settings
from fourfold.sources.tables import load_or_build_table, write_result
from tests.support import collect_sorted_rows

COUNTS_TABLE = Table("counts", "name string, n bigint", ("name",))


def counts(spark, **counts_by_name):
    return create_small_df(spark, list(counts_by_name.items()), COUNTS_TABLE.schema)


def test_interrupted_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    with pytest.raises(InterruptedError), CommitLog(spark, str(tmp_path)).commit(
        0
    ) as commit:
        commit.write(COUNTS_TABLE, counts(spark, lost=1))
        raise InterruptedError
    log = CommitLog(spark, str(tmp_path))
    assert log.versions == [] and log.read(COUNTS_TABLE).isEmpty()

    with log.commit(0) as commit:
        commit.write(COUNTS_TABLE, counts(spark, kept=2))
        commit.facts["note"] = 0.1
    reopened_log = CommitLog(spark, str(tmp_path))
    assert collect_sorted_rows(reopened_log.read(COUNTS_TABLE)) == [("kept", 2)]
    assert reopened_log.facts(0) == {"note": 0.1}
    with pytest.raises(FileExistsError), reopened_log.commit(0):
        pass


def test_commit_log_discards_only_its_own_versions(spark, tmp_path):
    with CommitLog(spark, str(tmp_path)).commit(0):
        pass
    log = CommitLog(spark, str(tmp_path))
    for version in (1, 2):
        with log.commit(version):
            pass
    log.discard_before(2)
    assert CommitLog(spark, str(tmp_path)).versions == [0, 2]


def sum_counts(rows, keys):
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


@pytest.mark.parametrize(
    "fold", [upsert_increments, partial(merge_into, combine=sum_counts)]
)
def test_upserts_write_changed_keys_and_periodic_snapshots(
    spark, tmp_path, monkeypatch, fold
):
    monkeypatch.setattr(commits, "FULL_COPY_EVERY", 2)
    log = CommitLog(spark, str(tmp_path))
    for version, batch in enumerate(
        [{"a": 1, "b": 1}, {"b": 2, "c": 2}, {"c": 4}, {"a": 8}]
    ):
        with log.commit(version) as commit:
            merged_df = fold(commit, COUNTS_TABLE, counts(spark, **batch))
        assert {name for name, _ in merged_df.collect()} == set(batch)
    assert [log.read(COUNTS_TABLE, [version]).count() for version in range(4)] == [
        2,
        2,
        3,
        1,
    ]
    assert collect_sorted_rows(log.current(COUNTS_TABLE)) == [
        ("a", 9),
        ("b", 3),
        ("c", 6),
    ]
    assert not any(
        "/00000001-" in path for path in log.current(COUNTS_TABLE).inputFiles()
    )


def test_small_upsert_shuffles_only_matching_target_rows(spark, tmp_path, monkeypatch):
    log = CommitLog(spark, str(tmp_path))
    with log.commit(0) as commit:
        upsert_increments(commit, COUNTS_TABLE, counts(spark, a=1, b=1))
    monkeypatch.setattr(commits.Commit, "upsert", lambda _, table, rows: rows)
    with log.commit(1) as commit:
        merged_df = upsert_increments(commit, COUNTS_TABLE, counts(spark, a=1))
    join_subplan = (
        merged_df._jdf.queryExecution().executedPlan().toString().split("LeftSemi")[1]
    )
    assert join_subplan.index("FileScan") < join_subplan.index("Exchange")


def test_results_never_overwrite_existing_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_result(counts(spark, first=1), path)
    with pytest.raises(AnalysisException):
        write_result(counts(spark, second=2), path)
    assert collect_sorted_rows(
        load_or_build_table(spark, path, lambda: pytest.fail("built again"))
    ) == [("first", 1)]


def test_bound_folder_rejects_different_settings(spark, tmp_path):
    bind_folder_to_settings(spark, str(tmp_path), {"shape": (2, 3)})
    bind_folder_to_settings(spark, str(tmp_path), {"shape": (2, 3)})
    with pytest.raises(ValueError, match="Choose a new folder"):
        bind_folder_to_settings(spark, str(tmp_path), {"shape": (3, 2)})


def test_large_upsert_merges_with_target_rows_without_salting(
    spark, tmp_path, monkeypatch, broadcast_budget
):
    log = CommitLog(spark, str(tmp_path))
    with log.commit(0) as commit:
        upsert_increments(commit, COUNTS_TABLE, counts(spark, a=1, b=1))
    broadcast_budget(0)
    monkeypatch.setattr(commits.Commit, "upsert", lambda _, table, rows: rows)
    with log.commit(1) as commit:
        merged_df = upsert_increments(commit, COUNTS_TABLE, counts(spark, a=1, c=5))
    assert collect_sorted_rows(merged_df) == [("a", 2), ("c", 5)]
    assert "_salt" not in merged_df._jdf.queryExecution().executedPlan().toString()
