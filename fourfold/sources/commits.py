"""Atomic, versioned commits of multiple Parquet tables.

Training loops, incremental loads and streaming sinks all persist each step as a commit. An attempt
writes its tables to a unique directory and then adds a marker file. An interrupted attempt has no
marker and is ignored, so nothing is overwritten and no atomic directory rename is needed. A commit
log supports only one writer at a time.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from fourfold.execution import create_small_df
from fourfold.sources import folders

FilterFn = Callable[[DataFrame], DataFrame]

_MARKER = "_commit.json"

# Full snapshot interval for keyed tables. Versions in between store only the changed rows.
FULL_COPY_EVERY = 16


@dataclass(frozen=True)
class Table:
    """Definition of a table in a commit log. Upserts require ``keys``."""

    name: str
    schema: str
    keys: tuple[str, ...] = ()


class CommitLog:
    """A log of the completed commits in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = path
        self._own: dict[int, folders.ManagedFolder] = {}
        self._attempts: dict[int, list[str]] = defaultdict(list)
        for name in folders.list_names(spark, path):
            self._attempts[int(name.rpartition("-")[0])].append(f"{path}/{name}")
        # Markers are checked lazily, so opening a long log takes only one directory listing.
        self._folders: dict[int, str | None] = {}

    def _folder(self, version: int) -> str | None:
        if version not in self._folders:
            attempts = self._attempts.get(version, ())
            committed_paths = (
                path
                for path in attempts
                if folders.exists(self.spark, f"{path}/{_MARKER}")
            )
            self._folders[version] = next(committed_paths, None)
        return self._folders[version]

    def __contains__(self, version: int) -> bool:
        return self._folder(version) is not None

    @property
    def versions(self) -> list[int]:
        return [version for version in sorted(self._attempts) if version in self]

    @property
    def last(self) -> int | None:
        """The latest committed version, or ``None`` if there are no commits."""
        versions_desc = sorted(self._attempts, reverse=True)
        return next((version for version in versions_desc if version in self), None)

    @contextmanager
    def commit(self, version: int) -> Iterator["Commit"]:
        """Atomically commit the writes made in the ``with`` block, unless the block raises."""
        if version in self:
            raise FileExistsError(f"{self._path} already has version {version}.")
        folder = folders.ManagedFolder(self.spark, self._path, f"{version:08d}")
        commit = Commit(self, version, folder.path)
        yield commit
        folders.write_json(self.spark, f"{folder.path}/{_MARKER}", commit.facts)
        self._attempts[version].append(folder.path)
        self._folders[version] = folder.path
        self._own[version] = folder

    def facts(self, version: int) -> dict:
        """Return the commit metadata saved with a version."""
        return folders.read_json(self.spark, f"{self._folder(version)}/{_MARKER}")

    def discard_before(self, version: int) -> None:
        """Delete versions older than ``version``, but only those written by this instance."""
        for old_version in [v for v in self._own if v < version]:
            del self._attempts[old_version], self._folders[old_version]
            self._own.pop(old_version).remove()

    def read(self, table: Table, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the rows written by the given versions, or by all versions by default."""
        selected_versions = self.versions if versions is None else versions
        paths = [
            f"{self._folder(version)}/{table.name}" for version in selected_versions
        ]
        if not paths:
            return create_small_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def latest(self, table: Table) -> DataFrame:
        """Read the latest snapshot of a table that every version writes in full."""
        return self.read(table, [] if self.last is None else [self.last])

    def history(self, table: Table) -> DataFrame:
        """Read an upserted table's last snapshot and later changes, with a ``version`` column."""
        return self.read(_with_version_column(table), self._since_full_copy())

    def current(self, table: Table, key_filter: FilterFn | None = None) -> DataFrame:
        """Return the latest row for each key of an upserted table.

        ``key_filter`` selects the keys of interest before rows are deduplicated.
        """
        df = key_filter(self.history(table)) if key_filter else self.history(table)
        if len(self._since_full_copy()) > 1:
            df = _get_latest_rows(df, table)
        return df.drop("version")

    def _since_full_copy(self) -> range:
        """Return the versions required to rebuild an upserted table. Older ones can be deleted."""
        if self.last is None:
            return range(0)
        required_versions = range(
            self.last // FULL_COPY_EVERY * FULL_COPY_EVERY, self.last + 1
        )
        if missing := [version for version in required_versions if version not in self]:
            raise FileNotFoundError(
                f"{self._path} lacks the versions {missing}, which it needs."
            )
        return required_versions


class Commit:
    """A single attempt to write a version."""

    def __init__(self, log: CommitLog, version: int, path: str):
        self.log = log
        self.version = version
        self.facts: dict = {}
        self._path = path

    def write(self, table: Table, df: DataFrame, **options: str) -> DataFrame:
        """Write a table to the commit and return its rows, read back from storage."""
        path = f"{self._path}/{table.name}"
        df.write.options(**options).parquet(path)
        return self.log.spark.read.schema(table.schema).parquet(path)

    def upsert(self, table: Table, updates_df: DataFrame) -> DataFrame:
        """Replace the rows whose keys are in ``updates_df`` and insert the new ones.

        Returns the stored rows for those keys. Versions must be consecutive, starting at 0.
        """
        df = updates_df.withColumn("version", lit(self.version))
        if self.version and self.version % FULL_COPY_EVERY == 0:
            existing_df = self.log.current(table).withColumn(
                "version", lit(self.version - 1)
            )
            df = _get_latest_rows(df.unionByName(existing_df), table)
        stored_df = self.write(_with_version_column(table), df)
        return stored_df.filter(col("version") == self.version).drop("version")

    def current(self, table: Table) -> DataFrame:
        """Return all rows of a table upserted in this commit, as readers will see them."""
        versioned_table = _with_version_column(table)
        df = self.log.spark.read.schema(versioned_table.schema).parquet(
            f"{self._path}/{table.name}"
        )
        if self.version % FULL_COPY_EVERY:
            df = _get_latest_rows(df.union(self.log.history(table)), table)
        return df.drop("version")


def _with_version_column(table: Table) -> Table:
    return Table(table.name, f"{table.schema}, version int", table.keys)


def _get_latest_rows(history_df: DataFrame, table: Table) -> DataFrame:
    value_cols = [name for name in history_df.columns if name not in table.keys]
    latest_exprs = (expr(f"max_by({name}, version) AS {name}") for name in value_cols)
    return history_df.groupBy(*table.keys).agg(*latest_exprs)
