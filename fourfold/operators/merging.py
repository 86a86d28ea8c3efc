"""Incremental merges of partial results into a stored, keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourfold.execution import cached
from fourfold.operators.lookup import filter_by_keys
from fourfold.sources.commits import Commit, Table

CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]


def upsert_increments(commit: Commit, table: Table, increments: DataFrame) -> DataFrame:
    """Add ``increments``, any number per key, to a table of sums, and upsert the changed keys.

    The increments are pre-aggregated, so that only stored rows with matching keys are shuffled.
    """
    (value_col,) = (name for name in increments.columns if name not in table.keys)

    def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))

    return merge_into(commit, table, sum_by_key(increments, table.keys), sum_by_key)


def merge_into(
    commit: Commit,
    table: Table,
    updates_df: DataFrame,
    combine: CombineFn,
    scope: Sequence[str] | None = None,
) -> DataFrame:
    """Combine ``updates_df`` with the stored rows that have matching keys, and upsert the result.

    Only rows for the affected keys are written and returned. If ``scope``, a subset of the key
    columns, is given, all stored rows that match an update on those columns are included.
    """
    if commit.log.last is None:
        return commit.upsert(table, combine(updates_df, table.keys))
    with cached(updates_df):
        affected_keys = updates_df.select(*(scope or table.keys))
        # The full key is unique within each version, so skew handling is only needed with a scope.
        existing_df = commit.log.current(
            table, lambda df: filter_by_keys(df, affected_keys, not scope)
        )
        return commit.upsert(
            table, combine(updates_df.unionByName(existing_df), table.keys)
        )
