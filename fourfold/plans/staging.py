"""Helpers that stage stored tables as input for file-based and streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fourfold.execution import new_scratch_path
from fourfold.sources import folders
from fourfold.sources.tables import load_table, stream_table
from fourfold.sources.text_files import stream_lines, write_text_files

# Takes the streaming DataFrame and the output directory.
StartQueryFn = Callable[[DataFrame, str], StreamingQuery]

_NUM_BATCHES = 3


def stage_text_files(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[str, str]:
    """Recreate text files from a table of lines and return the input and output directories."""
    staging_dir = new_scratch_path(spark, table_name)
    write_text_files(load_table(spark, data_dir, table_name), f"{staging_dir}/files")
    return f"{staging_dir}/files", f"{staging_dir}/output"


def replay_lines(
    spark: SparkSession, data_dir: str, table_name: str, start_query: StartQueryFn
) -> str:
    """Replay a table of lines as a text file stream and return the job's output directory."""
    source_dir, output_dir = stage_text_files(spark, data_dir, table_name)
    _replay_with_restart(
        spark,
        source_dir,
        lambda input_dir, max_files: start_query(
            stream_lines(spark, input_dir, max_files), output_dir
        ),
    )
    return output_dir


def replay_rows(
    spark: SparkSession, data_dir: str, table_name: str, start_query: StartQueryFn
) -> str:
    """Replay a typed table as a Parquet file stream and return the job's output directory."""
    staging_dir = new_scratch_path(spark, table_name)
    source_dir = f"{staging_dir}/files"
    output_dir = f"{staging_dir}/output"
    df = load_table(spark, data_dir, table_name)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / _NUM_BATCHES)).parquet(
        source_dir
    )
    _replay_with_restart(
        spark,
        source_dir,
        lambda input_dir, max_files: start_query(
            stream_table(spark, input_dir, table_name, max_files), output_dir
        ),
    )
    return output_dir


def _replay_with_restart(
    spark: SparkSession,
    source_dir: str,
    start_query: Callable[[str, int], StreamingQuery],
) -> None:
    """Process the files in two incremental runs to simulate a scheduled job.

    The query stops after the first run and restarts from its checkpoint for the second.
    """
    input_dir = f"{source_dir}-inbox"
    file_names = folders.list_names(spark, source_dir)
    first_run_size = math.ceil(len(file_names) / _NUM_BATCHES)
    num_processed = 0
    for run_files, num_batches in (
        (file_names[:first_run_size], 1),
        (file_names[first_run_size:], _NUM_BATCHES - 1),
    ):
        folders.move_all(spark, run_files, source_dir, input_dir)
        if (
            num_pending := folders.content_size(spark, input_dir)["files"]
            - num_processed
        ):
            start_query(
                input_dir, math.ceil(num_pending / num_batches)
            ).awaitTermination()
            num_processed += num_pending
