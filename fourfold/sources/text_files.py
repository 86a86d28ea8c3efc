"""Read and write text files as DataFrames with ``file_name`` and ``line`` columns.

A file's name is its path relative to the input directory. A file may also be stored as part files
in a ``file_name=<name>`` partition directory, which lets ``write_text_files`` write it in parallel.
"""

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from fourfold.execution import repartition_small_scan
from fourfold.sources import folders

Paths = str | Sequence[str]

_GLOB_CHARACTERS = re.compile(r"[*?\[\]{}\\]")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Placeholder that Spark writes for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def fingerprint_input(spark: SparkSession, paths: Paths) -> dict:
    """Return the file count and a digest of each file's path, length and modification time, so a
    resumed job can detect changed input. Only file metadata is read.
    """
    digest = "bit_xor(xxhash64(path, length, modificationTime)) AS digest"
    return (
        _file_listing(spark, paths)
        .selectExpr("count(*) AS files", digest)
        .first()
        .asDict()
    )


def _file_listing(spark: SparkSession, paths: Paths) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(to_path_list(paths))


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def file_name(spark: SparkSession, paths: Paths) -> Column:
    """Return each row's source file name, relative to the deepest common directory of ``paths``."""
    common_dir = posixpath.commonpath(
        [_enclosing_folder(spark, path) for path in to_path_list(paths)]
    )
    depth = len([part for part in common_dir.split("/") if part])
    relative_path_pattern = rf"^[^:/]+:(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/(.*)"
    uri = col("_metadata.file_path")
    parent = substring_index(substring_index(uri, "/", -2), "/", 1)
    partition_value = _unescape(_unescape(substring_index(parent, "=", -1)))
    return when(
        parent.startswith("file_name="),
        replace(partition_value, lit(_HIVE_DEFAULT_PARTITION)),
    ).otherwise(_unescape(regexp_extract(uri, relative_path_pattern, 1)))


def _enclosing_folder(spark: SparkSession, path: str) -> str:
    absolute_path = folders.absolute_path(spark, path)
    if folders.is_folder(spark, path):
        return absolute_path
    return posixpath.dirname(_GLOB_CHARACTERS.split(absolute_path)[0])


def _unescape(text: Column) -> Column:
    # Plus signs are literal in paths, but url_decode would convert them to spaces.
    return url_decode(replace(text, lit("+"), lit("%2B")))


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List ``file_name`` and ``path`` for each file or part under ``paths`` without opening it."""
    return _file_listing(spark, paths).select(
        file_name(spark, paths).alias("file_name"), "path"
    )


def read_lines(
    spark: SparkSession, paths: Paths, named_from: Paths | None = None
) -> DataFrame:
    """Read all lines from the given files, directories or glob patterns.

    If ``paths`` is a subset of the input, pass the full input as ``named_from`` to keep file names
    relative to it.
    """
    reader = spark.read.schema("line string").option("recursiveFileLookup", True)
    file_name_col = file_name(spark, named_from or paths)
    return reader.text(to_path_list(paths)).select(
        file_name_col.alias("file_name"), "line"
    )


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from text files as they arrive in ``input_dir``."""
    reader = spark.readStream.schema("line string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    lines = reader.text(input_dir, recursiveFileLookup=True)
    return lines.select(file_name(spark, input_dir).alias("file_name"), "line")


def read_corpus(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines and add a unique ``line_id`` to distinguish duplicates.

    The id depends on the line's position in its file split, so it is stable across task retries.
    """
    lines = read_lines(spark, paths).withColumn(
        "line_id", monotonically_increasing_id()
    )
    return repartition_small_scan(lines, "line_id")


def write_text_files(lines: DataFrame, output_dir: str) -> None:
    """Write ``line`` as text files in a new directory, partitioned by ``file_name``.

    Each part file is sorted by ``line_id``.
    """
    _write_lines(
        lines.sortWithinPartitions("file_name", "line_id"), output_dir, ["file_name"]
    )


def write_corpus(lines: DataFrame, output_dir: str) -> None:
    """Write the ``line`` column as text files in a new directory."""
    _write_lines(lines, output_dir, [])


def _write_lines(lines: DataFrame, output_dir: str, partition_by: list[str]) -> None:
    has_bom = col("line").startswith(_BYTE_ORDER_MARK)
    observation = Observation()
    non_bom_lines = lines.observe(
        observation, count_if(has_bom).alias("n_marked")
    ).filter(~has_bom)
    non_bom_lines.select(*partition_by, "line").write.partitionBy(partition_by).text(
        output_dir
    )
    if observation.get["n_marked"]:
        # Readers strip a byte order mark (BOM) at the start of a file. To preserve it, write each
        # line that starts with a BOM to its own file, prefixed with a second BOM.
        escaped_line = concat(lit(_BYTE_ORDER_MARK), "line")
        bom_lines = lines.filter(has_bom).select(*partition_by, escaped_line)
        writer = bom_lines.write.partitionBy(partition_by).option(
            "maxRecordsPerFile", 1
        )
        writer.mode("append").text(output_dir)
