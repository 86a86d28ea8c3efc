"""Helpers for materializing DataFrames, sizing partitions and running jobs concurrently."""

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20
# Multiple tasks per core balance the load when some tasks finish early.
_TASKS_PER_CORE = 2


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="fourfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Unlike ``checkpoint_df``, this provides compression, column pruning and size statistics, but
    does not preserve partitioning.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lineage is preserved."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark deletes unreferenced shuffle files.

    Spark detects them only during garbage collection, which rarely runs on an idle driver.
    """
    gc.collect()
    spark._jvm.System.gc()


def compute_num_tasks(
    spark: SparkSession, n_rows: int, least_rows: int, most_rows: int
) -> int:
    """Return the number of tasks for a stage that runs repeatedly.

    Each task gets at most ``most_rows``. Idle cores are used as long as each task still gets
    ``least_rows``, below which scheduling overhead outweighs the extra parallelism.
    """
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // least_rows
    )
    return max(2, useful_parallelism, math.ceil(n_rows / most_rows))


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to a few tasks per core, each processing its input partitions sequentially.

    Every task reports 10 to 20 kB of metrics for its whole plan. For a stage that runs repeatedly,
    coalescing makes this overhead scale with cluster size rather than data size.
    """
    return df.coalesce(
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_small_scan(
    df: DataFrame, *key_cols: str, bytes_per_core: int = _ROW_GROUP_BYTES
) -> DataFrame:
    """Repartition a small scan across all cores, by the unique key ``key_cols`` if given.

    Use this before work that is expensive per input byte, such as generating token pairs. Scans
    with at least ``bytes_per_core`` for each core are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *key_cols)
        if _estimate_scan_bytes(df) < n_cores * bytes_per_core
        else df
    )


def repartition_by_size(
    df: DataFrame, bytes_per_task: int, *key_cols: str
) -> DataFrame:
    """Repartition a scan across all cores, with at most about ``bytes_per_task`` per partition.

    Use this before an aggregation that is many times larger than its input and would spill.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(n_cores, math.ceil(_estimate_scan_bytes(df) / bytes_per_task)), *key_cols
    )


def union_as_partitions(scan_groups: Sequence[Sequence[DataFrame]]) -> DataFrame:
    """Union the scans into one partition per group, each reading its scans sequentially.

    Stored rows needed by many tasks are read directly from storage, whereas a shuffle would write
    a copy for each task. Missing columns are filled with nulls.
    """
    dfs = [union_as_single_partition(scans) for scans in scan_groups]
    # Spark collapses a union of single-partition inputs into one. An empty input prevents that.
    empty_df = dfs[-1].sparkSession.range(0, 2, 1, 2).where("id < 0").select()
    dfs[-1] = _union_by_name(dfs[-1], empty_df)
    while len(dfs) > 1:
        dfs = [reduce(DataFrame.union, dfs[i : i + 2]) for i in range(0, len(dfs), 2)]
    return dfs[0]


def union_as_single_partition(scans: Sequence[DataFrame]) -> DataFrame:
    """Union ``scans`` into one partition that reads them in order. Missing columns are null."""
    return reduce(_union_by_name, scans).coalesce(1)


def _union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.unionByName(second, allowMissingColumns=True)


def _estimate_scan_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, tasks_per_call: int
) -> list:
    """Call ``func`` on every item, running calls concurrently to use idle cores.

    ``tasks_per_call`` is the parallelism of one call's stages. Calls that saturate the cluster run
    sequentially, so that only one of them holds cached data at a time.
    """
    max_workers = max(
        1, min(8, 4 * spark.sparkContext.defaultParallelism // tasks_per_call)
    )
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted parameters) via Arrow, without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
