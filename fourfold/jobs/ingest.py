"""Ingest and validate text feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit

from fourfold.operators.vocabulary import split_lines
from fourfold.sources.feeds import PARSERS, REJECTION_REASONS, quarantine_bad_lines
from fourfold.sources.folders import bind_folder_to_settings
from fourfold.sources.tables import write_result
from fourfold.sources.text_files import (
    Paths,
    fingerprint_input,
    read_lines,
    write_corpus,
)


def load_feed(
    spark: SparkSession,
    feed: str,
    input_paths: Paths,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Load ``observation``, ``rating`` or ``sensor`` files and return the typed rows.

    Writes valid records to ``<output_dir>/records`` (partitioned by subject for sensor readings)
    and rejected lines to ``<output_dir>/quarantine``.
    """
    bind_folder_to_settings(
        spark,
        output_dir,
        {"input": fingerprint_input(spark, input_paths), "feed": feed},
    )
    parsed = PARSERS[feed](read_lines(spark, input_paths))
    records = quarantine_bad_lines(parsed, f"{output_dir}/quarantine", strict)
    return write_result(
        records, f"{output_dir}/records", ["subject"] if feed == "sensor" else []
    )


def validate_feeds(lines_by_feed: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Validate feeds before a run, counting each file's accepted lines and rejections by reason.

    Writes ``<output_dir>/bad_lines`` and ``<output_dir>/report``, and returns the report.
    """
    parsed_feeds = (
        PARSERS[feed](lines).select(
            lit(feed).alias("feed"), "file_name", "reason", "line"
        )
        for feed, lines in lines_by_feed.items()
    )
    parsed = reduce(DataFrame.union, parsed_feeds)
    counts = parsed.groupBy("feed", "file_name").agg(
        expr("count(*) AS n_lines"),
        expr("count_if(reason IS NULL) AS n_accepted"),
        *(
            expr(f"count_if(reason = '{reason}') AS n_bad_{reason}")
            for reason in REJECTION_REASONS
        ),
    )
    report = write_result(counts, f"{output_dir}/report")
    has_rejects = not report.filter("n_accepted < n_lines").isEmpty()
    write_result(
        parsed.filter(isnotnull("reason") & lit(has_rejects)), f"{output_dir}/bad_lines"
    )
    return report


def export_corpus(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write the lines of the documents' ``text`` as UTF-8 text files, and return the lines."""
    lines = split_lines(documents)
    write_corpus(lines, output_dir)
    return lines
