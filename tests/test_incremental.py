import shutil

import pytest

from fourfold.jobs import incremental
from fourfold.sources import commits
from fourfold.sources.commits import Commit, CommitLog
from fourfold.sources.feeds import QUARANTINE
from tests.support import collect_sorted_rows, write_files


def test_deduplicates_files_by_relative_path(spark, tmp_path):
    input_dir = tmp_path / "in"
    store = f"{tmp_path}/store"
    write_files(input_dir, {"day 1/[a].txt": "a,1\na,3\nb,5\nheader\n"})
    assert incremental.merge_observation_files(spark, str(input_dir), store) == 1

    write_files(input_dir, {"day 1/[a].txt": "a,1000\n", "day 2/[a].txt": "a,5\nc,0\n"})
    assert incremental.merge_observation_files(spark, str(input_dir), store) == 1
    assert incremental.merge_observation_files(spark, str(input_dir), store) == 0
    assert collect_sorted_rows(incremental.read_group_stats(spark, store)) == [
        ("a", 3, 9, 3, pytest.approx(8 / 3), 2),
        ("b", 1, 5, 5, 0, 1),
        ("c", 1, 0, 0, 0, 1),
    ]
    quarantine = CommitLog(spark, store).read(QUARANTINE)
    assert collect_sorted_rows(quarantine) == [("day 1/[a].txt", "header", "width")]


def test_retry_after_partial_commit_does_not_double_count(spark, tmp_path, monkeypatch):
    input_dir = write_files(tmp_path / "in", {"1.txt": "a b"})
    store = f"{tmp_path}/store"
    incremental.merge_corpus_files(spark, input_dir, store)
    write_files(tmp_path / "in", {"2.txt": "B c a", "3.txt": "c c"})
    original_write = Commit.write

    def fail_on_loaded_files_write(commit, table, rows):
        if table.name == incremental.LOADED_FILES.name:
            raise InterruptedError
        return original_write(commit, table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "write", fail_on_loaded_files_write)
        incremental.merge_corpus_files(spark, input_dir, store)
    assert collect_sorted_rows(incremental.read_cooccurrence(spark, store)) == [
        ("a", "b", 1)
    ]

    monkeypatch.setattr(incremental, "FILES_PER_COMMIT", 1)
    assert incremental.merge_corpus_files(spark, input_dir, store) == 2
    assert collect_sorted_rows(incremental.read_cooccurrence(spark, store)) == [
        ("a", "b", 1.5),
        ("a", "c", 1),
        ("b", "c", 1),
        ("c", "c", 1),
    ]
    with pytest.raises(ValueError, match="Choose a new folder"):
        incremental.merge_corpus_files(spark, input_dir, store, window=2)


def test_load_tolerates_expired_commits_but_fails_on_version_gap(
    spark, tmp_path, monkeypatch
):
    def copy_store_excluding(*patterns: str) -> str:
        copy_dir = tmp_path / f"without {len(patterns)}"
        return str(
            shutil.copytree(store, copy_dir, ignore=shutil.ignore_patterns(*patterns))
        )

    monkeypatch.setattr(commits, "FULL_COPY_EVERY", 2)
    store = f"{tmp_path}/store"
    for i in range(4):
        input_dir = write_files(tmp_path / "in", {f"{i}.txt": "a b"})
        incremental.merge_corpus_files(spark, input_dir, store)
    write_files(tmp_path / "in", {"4.txt": "a b"})

    pruned_store = copy_store_excluding("00000000-*", "00000001-*")
    assert incremental.merge_corpus_files(spark, input_dir, pruned_store) == 1
    assert collect_sorted_rows(incremental.read_cooccurrence(spark, pruned_store)) == [
        ("a", "b", 5)
    ]
    with pytest.raises(FileNotFoundError, match=r"lacks the versions \[2\]"):
        incremental.merge_corpus_files(
            spark, input_dir, copy_store_excluding("00000002-*")
        )
