"""Incrementally update stored tables as new files arrive, without reprocessing old files.

Each load commits its changes atomically with the names of its input files, so a rerun after a
failure neither loses nor duplicates data. Every full snapshot also lists all loaded files, so
commits older than the latest snapshot can be expired.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit

from fourfold.execution import repartition_by_size, create_small_df
from fourfold.functions.text import tokens
from fourfold.operators.cooccurrence import TEXT_BYTES_PER_TASK, WINDOW, context_pairs
from fourfold.operators.merging import upsert_increments, merge_into
from fourfold.operators.moments import (
    SUMMARY_SCHEMA,
    finalize_summaries,
    merge_summaries,
    summarize,
)
from fourfold.sources.commits import Commit, CommitLog, Table
from fourfold.sources.feeds import (
    QUARANTINE,
    parse_observations,
    split_valid_and_rejected,
)
from fourfold.sources.folders import bind_folder_to_settings
from fourfold.sources.text_files import Paths, list_files, escape_glob, read_lines

LOADED_FILES = Table("loaded_files", "file_name string", ("file_name",))
GROUPS = Table("groups", f"grp string, {SUMMARY_SCHEMA}, n_files bigint", ("grp",))
WORD_PAIRS = Table(
    "word_pairs", "word_a string, word_b string, x double", ("word_a", "word_b")
)

# Maximum number of new files per commit. Larger loads are split across several commits.
FILES_PER_COMMIT = 10_000


def merge_observation_files(
    spark: SparkSession, input_paths: Paths, store_path: str
) -> int:
    """Merge new ``group,value`` files into the group summaries and return the new file count."""

    def merge_groups(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        return merge_summaries(df, keys, add=["n_files"])

    def load_batch(lines: DataFrame, commit: Commit) -> None:
        with split_valid_and_rejected(parse_observations(lines)) as (
            valid_df,
            rejected_df,
        ):
            commit.write(QUARANTINE, rejected_df)
            file_summaries = summarize(valid_df, ["grp", "file_name"], "value")
            updates = file_summaries.drop("file_name").withColumn("n_files", lit(1))
            merge_into(commit, GROUPS, updates, merge_groups)

    bind_folder_to_settings(spark, store_path, {"table": GROUPS.name})
    return _load_new_files(spark, input_paths, store_path, load_batch)


def read_group_stats(spark: SparkSession, store_path: str) -> DataFrame:
    """Return per-group statistics over all loaded files. ``n_files`` counts contributing files."""
    stats = finalize_summaries(CommitLog(spark, store_path).current(GROUPS))
    return stats.select("grp", "n", "total", "mean", "variance", "n_files")


def merge_corpus_files(
    spark: SparkSession, input_paths: Paths, store_path: str, window: int = WINDOW
) -> int:
    """Merge new text files into the stored co-occurrence matrix and return the new file count.

    The matrix is keyed by words, because ids shift whenever frequencies change.
    """

    def load_batch(lines: DataFrame, commit: Commit) -> None:
        repartitioned = repartition_by_size(lines.select("line"), TEXT_BYTES_PER_TASK)
        words = repartitioned.select(tokens("line").alias("token_ids"))
        pairs = context_pairs(words, window).selectExpr(
            "least(word_id, context_id) AS word_a",
            "greatest(word_id, context_id) AS word_b",
            "weight AS x",
        )
        upsert_increments(commit, WORD_PAIRS, pairs)

    bind_folder_to_settings(
        spark, store_path, {"table": WORD_PAIRS.name, "window": window}
    )
    return _load_new_files(spark, input_paths, store_path, load_batch)


def read_cooccurrence(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the weight ``x`` of each pair ``word_a`` <= ``word_b`` over all loaded files."""
    return CommitLog(spark, store_path).current(WORD_PAIRS)


def _load_new_files(
    spark: SparkSession,
    input_paths: Paths,
    store_path: str,
    load_batch: Callable[[DataFrame, Commit], None],
) -> int:
    log = CommitLog(spark, store_path)
    input_files = list_files(spark, input_paths)
    n_loaded = 0
    while True:
        pending = input_files.join(log.current(LOADED_FILES), "file_name", "left_anti")
        batch = (
            pending.groupBy("file_name").agg(collect_set("path")).take(FILES_PER_COMMIT)
        )
        if batch:
            paths = [
                escape_glob(path) for _, file_paths in batch for path in file_paths
            ]
            file_names = create_small_df(
                spark, [[name] for name, _ in batch], LOADED_FILES.schema
            )
            with log.commit(0 if log.last is None else log.last + 1) as commit:
                load_batch(read_lines(spark, paths, named_from=input_paths), commit)
                commit.upsert(LOADED_FILES, file_names.coalesce(1))
        n_loaded += len(batch)
        if len(batch) < FILES_PER_COMMIT:
            return n_loaded
