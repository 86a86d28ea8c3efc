"""Queries that load, validate and write text files."""

from pyspark.sql import DataFrame, SparkSession

from fourfold.execution import new_scratch_path, repartition_small_scan
from fourfold.jobs.ingest import export_corpus, load_feed, validate_feeds
from fourfold.plans.staging import stage_text_files
from fourfold.sources.feeds import PARSERS
from fourfold.sources.tables import load_table
from fourfold.sources.text_files import read_lines


def read_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the group and value from each valid line of the observation files."""
    return load_feed(
        spark, "observation", *stage_text_files(spark, data_dir, "observation_lines")
    )


def read_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user, item and score from each valid line of the rating files."""
    return load_feed(
        spark, "rating", *stage_text_files(spark, data_dir, "rating_lines")
    )


def read_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the subject, activity and 31 features for each valid line of the sensor logs."""
    return load_feed(
        spark, "sensor", *stage_text_files(spark, data_dir, "sensor_lines")
    )


def read_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each corpus line with its file name, including blank and duplicate lines."""
    files, _ = stage_text_files(spark, data_dir, "corpus_lines")
    return read_lines(spark, files)


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, and rejected lines by reason, per file of the three delimited feeds."""
    feeds = {feed: load_table(spark, data_dir, f"{feed}_lines") for feed in PARSERS}
    return validate_feeds(feeds, new_scratch_path(spark, "feed-check"))


def split_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into lines and export them as a corpus for word vector training."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return export_corpus(
        repartition_small_scan(documents, "doc_id"), new_scratch_path(spark, "corpus")
    )
