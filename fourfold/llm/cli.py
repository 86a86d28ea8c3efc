"""Run one corpus query over a folder of Parquet tables and write its result as a new table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fourfold.llm import queries
from fourfold.session import build_session
from fourfold.sources.tables import write_result

_COMMANDS = {
    "secrets": queries.secret_findings,
    "personal-data": queries.personal_data_findings,
    "toxicity": queries.toxicity_scores,
    "urls": queries.url_verdicts,
    "near-duplicates": queries.near_duplicate_groups,
    "embedding-duplicates": queries.embedding_duplicates,
    "embedding-recall": queries.embedding_recall,
    "benchmark-overlap": queries.benchmark_overlap,
    "token-counts": queries.word_piece_counts,
    "sentence-pieces": queries.sentence_piece_ids,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fourfold.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--tables", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"fourfold {args.command}")
    write_result(_COMMANDS[args.command](spark, args.tables), args.output).show()
