"""File utilities for any Hadoop-compatible file system available to Spark."""

import json
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_RENAMES_AT_ONCE = 16


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for libraries unaware of Spark's defaults."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def content_size(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the file count and total bytes under a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    summaries = [
        fs.getContentSummary(status.getPath())
        for status in fs.globStatus(hadoop_path) or ()
    ]
    return {
        "files": sum(summary.getFileCount() for summary in summaries),
        "bytes": sum(summary.getLength() for summary in summaries),
    }


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. An existing target is never overwritten."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def move_all(
    spark: SparkSession, names: Iterable[str], source: str, target: str
) -> None:
    """Move the named entries between directories concurrently, since renames are I/O-bound."""
    with ThreadPoolExecutor(_RENAMES_AT_ONCE) as pool:
        list(
            pool.map(
                lambda name: move(spark, f"{source}/{name}", f"{target}/{name}"), names
            )
        )


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically write a small JSON file. ``path`` must not already exist."""
    temp_path = make_temp_path(path)
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def make_temp_path(path: str) -> str:
    """Return a unique, hidden sibling of ``path`` to write to before renaming."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}-{uuid.uuid4().hex}"


def bind_folder_to_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Save or verify a directory's run settings, so a run with other settings cannot resume from it."""
    path = f"{folder}/_settings.json"
    if not exists(spark, path):
        write_json(spark, path, settings)
    elif (stored_settings := read_json(spark, path)) != json.loads(
        json.dumps(settings)
    ):
        raise ValueError(
            f"{folder} belongs to a run with {stored_settings}, not {settings}. Choose a new folder."
        )


class ManagedFolder:
    """A uniquely named directory. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
