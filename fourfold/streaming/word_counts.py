"""Incremental word counts over a stream of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fourfold.operators.vocabulary import DEFAULT_FREQ_CUTOFF, word_counts
from fourfold.sources.commits import Commit, Table
from fourfold.streaming.sink import get_commit_log, start_commit_sink

WORDS = Table("words", "word string, freq bigint", ("word",))


def start_word_counts(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Count words in Spark's state store, with no expiry, and upsert each batch's updated counts."""

    def write_batch(updated_counts: DataFrame, commit: Commit) -> None:
        commit.upsert(WORDS, updated_counts)

    return start_commit_sink(
        word_counts(lines), output, write_batch, every, mode="update"
    )


def current_word_counts(
    spark: SparkSession, output: str, freq_cutoff: int = DEFAULT_FREQ_CUTOFF
) -> DataFrame:
    """Return all word counts, with ``is_kept`` flagging words above the training frequency cutoff."""
    words = get_commit_log(spark, output).current(WORDS)
    return words.withColumn("is_kept", col("freq") > freq_cutoff)
