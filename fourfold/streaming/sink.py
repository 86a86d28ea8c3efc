"""Exactly-once sink that writes each micro-batch to multiple tables in one commit."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fourfold.sources import folders
from fourfold.sources.commits import Commit, CommitLog


def get_commit_log(spark: SparkSession, output: str) -> CommitLog:
    """Return the log of batches committed by the streaming job that writes to ``output``."""
    return CommitLog(spark, f"{output}/batches")


def start_commit_sink(
    stream: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, Commit], None],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch as one commit, keyed by batch id.

    Spark may replay the last batch after a restart; the write is skipped if it is already committed.
    ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all
    available data and stops.
    """
    commit_log = get_commit_log(stream.sparkSession, output)
    checkpoint_dir = f"{output}/checkpoint"
    if commit_log.last is not None and not folders.exists(
        stream.sparkSession, checkpoint_dir
    ):
        raise ValueError(
            f"{checkpoint_dir} is gone, so new batches would be taken for finished ones."
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in commit_log:
            # A stateful query only commits its state once the batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with commit_log.commit(batch_id) as commit:
            write_batch(batch_df, commit)

    writer = stream.writeStream.outputMode(mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
