"""Read and write Parquet tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fourfold.sources import folders
from fourfold.sources.sensor_layout import CHANNELS

_LINES_SCHEMA = "line_id bigint, file_name string, line string"

# Columns used by the named queries. Timestamps have no time zone and are interpreted as UTC.
SCHEMAS = {
    "observation_lines": _LINES_SCHEMA,
    "rating_lines": _LINES_SCHEMA,
    "corpus_lines": _LINES_SCHEMA,
    "sensor_lines": _LINES_SCHEMA,
    "observations": "study_id bigint, grp string, value double, measured_at timestamp_ntz",
    "ratings": "user_id bigint, item_id bigint, score double, rated_at timestamp_ntz",
    "sensor_readings": "reading_id bigint, subject bigint, elapsed double, activity int, "
    + ", ".join(f"{channel} double" for channel in CHANNELS),
    "user_starts": "user_id bigint, user_cluster int",
    "item_starts": "item_id bigint, item_cluster int",
    "vector_starts": "word string, main_vec array<double>, main_bias double, "
    "context_vec array<double>, context_bias double",
    "events": "event_type string, value double",
    "documents": "doc_id bigint, text string, lang string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def write_result(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a new table and read it back. Fails if ``path`` already exists."""
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(df.columns) if partition_by else stored_df


def append_rows(df: DataFrame, path: str) -> None:
    """Append via a hidden staging directory so an interrupted write exposes no partial files."""
    spark = df.sparkSession
    staging_path = folders.make_temp_path(path)
    df.write.parquet(staging_path)
    folders.move_all(spark, folders.list_names(spark, staging_path), staging_path, path)


def load_or_build_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table at ``path``, building it first unless a previous job attempt completed it.

    The table is staged and then renamed, so an interrupted attempt leaves nothing at ``path``.
    """
    if folders.exists(spark, path):
        return spark.read.parquet(path)
    df = build()
    staging_path = folders.make_temp_path(path)
    df.write.parquet(staging_path)
    folders.move(spark, staging_path, path)
    return spark.read.schema(df.schema).parquet(path)
