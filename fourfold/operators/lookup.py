"""Skew-safe joins to a lookup table when its size and the key skew are not known in advance."""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from fourfold.execution import checkpoint_df
from fourfold.functions.numbers import all_not_null, quote_identifier

BROADCAST_BYTES_CONF = "spark.fourfold.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 32


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum in-memory size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def fixed_width_bytes(n_rows: int, n_columns: int) -> int:
    """Estimate the in-memory size, in bytes, of a hash table with numeric columns."""
    return n_rows * (_ROW_OVERHEAD_BYTES + 8 * n_columns)


def measure_table_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated in-memory size in bytes. Arrays must be numeric."""
    row_bytes_sql = " + ".join(_variable_bytes_sql(field) for field in df.schema)
    n_rows, variable_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
    ).first()
    return n_rows, fixed_width_bytes(n_rows, len(df.columns)) + variable_bytes


def _variable_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"coalesce(octet_length({quote_identifier(field.name)}), 0L)"
    if isinstance(field.dataType, ArrayType):
        return f"coalesce(8L * array_size({quote_identifier(field.name)}), 0L)"
    return "0L"


def fits_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` fits the broadcast threshold. It should be stored or cheap to compute."""
    return measure_table_size(df)[1] <= get_broadcast_threshold(df.sparkSession)


def compute_salt_counts(
    df: DataFrame, key_sets: Sequence[Sequence[str]], freq_col: str | None = None
) -> list[dict[int, int]]:
    """For each set of key columns, map the hash of each hot key to its number of salt buckets.

    All key sets are counted in one pass. A bucket holds at most half of an average shuffle
    partition, so the number of hot keys is below twice the partition count. If ``df`` is already
    aggregated to one row per key, pass its count column as ``freq_col`` to avoid a shuffle.
    """
    n_buckets = 2 * get_shuffle_partitions(df)
    hashes = array(*(xxhash64(*columns) for columns in key_sets))
    exploded = posexplode(hashes).alias("place", "key_hash")
    if freq_col:
        counts = df.select(exploded, col(freq_col).alias("freq"))
    else:
        counts = (
            df.select(exploded)
            .groupBy("place", "key_hash")
            .agg(F.count("*").alias("freq"))
        )
    bucket_size = counts.agg(ceil(F.sum("freq") / (len(key_sets) * n_buckets))).scalar()
    bucket_counts = counts.select(
        "place", "key_hash", ceil(try_divide("freq", bucket_size)).alias("n")
    )
    salts = [{} for _ in key_sets]
    for key_set_idx, key_hash, count in bucket_counts.filter("n > 1").collect():
        salts[key_set_idx][key_hash] = count
    return salts


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: dict[int, int] | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot and null keys to spread them across tasks.

    Lookup rows for a hot key are replicated to each of its salt buckets. The salt is derived from
    the row's content, so it is deterministic across task retries. If ``salts`` from
    ``compute_salt_counts`` is not provided, an extra pass over ``df`` computes it.
    """
    keys = list(keys)
    salts = compute_salt_counts(df, [keys])[0] if salts is None else salts
    salt_values = explode(sequence(lit(0), _salt_bucket_count(salts) - 1))
    replicated_df = _with_salt(lookup_df, _key_hash(df, keys), salt_values)
    return (
        salt_skewed_keys(df, keys, salts)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def salt_skewed_keys(
    df: DataFrame, keys: Sequence[str], salts: dict[int, int]
) -> DataFrame:
    """Add a ``_salt`` column that splits hot and null keys into buckets and is 0 for other keys."""
    hashable_cols = (
        quote_identifier(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    )
    n_buckets = when(all_not_null(*keys), _salt_bucket_count(salts)).otherwise(
        2 * get_shuffle_partitions(df)
    )
    return _with_salt(
        df, _key_hash(df, keys), pmod(xxhash64(*hashable_cols), n_buckets).cast("int")
    )


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


def _with_salt(df: DataFrame, key_hash: Column, salt: Column) -> DataFrame:
    return (
        df.withColumn("_key_hash", key_hash).withColumn("_salt", salt).drop("_key_hash")
    )


def _salt_bucket_count(salts: dict[int, int]) -> Column:
    """Return the bucket count for ``_key_hash``, rounded up to a power of two to limit IN tests."""
    hashes_by_count = defaultdict(list)
    for key_hash, count in salts.items():
        hashes_by_count[1 << (count - 1).bit_length()].append(f"{key_hash}L")
    cases = [
        f"WHEN _key_hash IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    usage: DataFrame | None = None,
    reread: bool = False,
) -> DataFrame:
    """Run a skew-safe inner or left join to a lookup table with one row per key.

    ``lookup_df`` is broadcast if it fits the broadcast threshold. Otherwise the join is salted.

    ``usage`` holds the join keys and ``freq``, each key's approximate row count in ``df``. Without
    it, salting needs a counting pass, so ``df`` is checkpointed first. Set ``reread`` if it is
    cheaper to recompute. ``lookup_df`` is measured, so it should be stored or cheap to compute.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    if usage is not None:
        return salted_join(
            df, lookup_df, keys, how, compute_salt_counts(usage, [keys], "freq")[0]
        )
    return salted_join(df if reread else checkpoint_df(df), lookup_df, keys, how)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, assume_no_skew: bool = False
) -> DataFrame:
    """Return the rows of a stored table whose key is in ``keys_df``, which may contain duplicates.

    Set ``assume_no_skew`` to skip hot key detection when neither side has many rows for any key.
    """
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    if assume_no_skew:
        return df.join(keys_df.hint("merge"), keys_df.columns, "left_semi")
    return lookup_join(df, keys_df.distinct(), keys_df.columns, reread=True)
