"""Helpers for selecting document columns and joining results back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, xxhash64

from fourfold.execution import repartition_small_scan

_MIN_SCAN_BYTES_PER_CORE = 4 << 20


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table whose scan is too small to use every core."""
    return repartition_small_scan(
        docs, "doc_id", bytes_per_core=_MIN_SCAN_BYTES_PER_CORE
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return repartition_if_small(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def row_key() -> Column:
    """Build a join key unique to each id and text pair, even if ids are null or duplicated."""
    return concat_ws(":", col("doc_id").cast("long"), xxhash64(text_or_empty())).alias(
        "row_key"
    )


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` and all columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))
