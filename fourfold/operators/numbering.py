"""Consecutive row numbering without sorting a whole table or group in a single task."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from fourfold.execution import checkpoint_df
from fourfold.operators.lookup import lookup_join

# monotonically_increasing_id() stores the row index in the low 33 bits and the partition id above.
_PARTITION_ID_SHIFT = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based row number as ``output_col``. The ``order_by`` ordering must have no ties.

    Rows are range-partitioned, sorted and checkpointed to keep the partitions stable. Per-partition
    counts then convert each row's index within its partition to a global row number.
    """
    sorted_df, partition_id = _sort_with_monotonic_ids(df, order_by, output_col)
    local_index = col(output_col).bitwiseAND((1 << _PARTITION_ID_SHIFT) - 1)
    return sorted_df.withColumn(
        output_col, _partition_offset(sorted_df, partition_id, lit(1)) + local_index
    )


def add_running_offsets(
    df: DataFrame, order_by: Sequence[str | Column], weight_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight_col``. ``order_by`` must have no ties."""
    sorted_df, partition_id = _sort_with_monotonic_ids(df, order_by, output_col)
    running_sum = F.sum(weight_col).over(
        Window.partitionBy(partition_id).orderBy(output_col)
    )
    offset = _partition_offset(sorted_df, partition_id, col(weight_col))
    return sorted_df.withColumn(output_col, offset + running_sum - col(weight_col))


def _sort_with_monotonic_ids(
    df: DataFrame, order_by: Sequence[str | Column], id_col: str
) -> tuple[DataFrame, Column]:
    sorted_df = checkpoint_df(
        df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())
    )
    return sorted_df, shiftright(id_col, _PARTITION_ID_SHIFT).cast("int")


def _partition_offset(
    sorted_df: DataFrame, partition_id: Column, weight: Column
) -> Column:
    """Return, for each row, the total weight of all preceding partitions."""
    totals = dict(sorted_df.groupBy(partition_id).agg(F.sum(weight)).collect())
    ordered_totals = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(ordered_totals, initial=0)
    )
    return expr(f"array({offsets})")[partition_id]


def renumber_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    number_col: str,
    index_df: DataFrame | None = None,
) -> DataFrame:
    """Convert global row numbers, contiguous within each group, to zero-based per-group numbers.

    ``index_df`` optionally provides the same groups and numbers in a table that is cheaper to scan.
    """
    source_df = df if index_df is None else index_df
    group_offsets = checkpoint_df(
        source_df.groupBy(*group_cols).agg(F.min(number_col).alias("first_number"))
    )
    joined_df = lookup_join(df, group_offsets, group_cols, reread=True)
    return joined_df.withColumn(
        number_col, col(number_col) - col("first_number")
    ).select(df.columns)
