"""Clean raw documents and encode them as SentencePiece ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` Parquet tables. Every stage except the last preserves all columns of ``docs``,
regardless of their names. Null and empty texts pass every filter and produce no tokens, null ids
are preserved, duplicate rows that contain words are deduplicated, and empty input gives empty
output.

Stages that send text to Python workers lower the session's Arrow batch size limit.
"""

import argparse
import functools
import hashlib
import itertools
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fourfold.execution import new_scratch_path, create_small_df
from fourfold.llm.arrays import limit_arrow_batch_size
from fourfold.llm.decontamination import drop_contaminated
from fourfold.llm.jaccard_join import drop_near_duplicates
from fourfold.llm.queries import (
    PIECE_MODEL,
    read_table,
    tokenizer_file,
    train_toxicity_model,
)
from fourfold.llm.secret_scan import redact_secrets
from fourfold.llm.sentence_pieces import encode_documents
from fourfold.llm.toxicity import drop_toxic
from fourfold.session import build_session
from fourfold.sources.folders import bind_folder_to_settings
from fourfold.sources.tables import load_or_build_table
from fourfold.sources.text_files import fingerprint_input

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop documents scoring 0.5 or higher."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.75)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or share a word 10-gram with one."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped."""
    return redact_secrets(docs, new_scratch_path(spark, "ledger"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, ``piece_ids`` and ``n_pieces``."""
    limit_arrow_batch_size(spark)
    return encode_documents(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's result is written as Parquet under ``output`` (by default a new directory in
    ``spark.checkpoint.dir``) and read back by the next stage. Rerunning with the same ``output``
    resumes after the last completed stage. A directory created from different inputs is rejected.
    """
    if output:
        bind_folder_to_settings(spark, output, _build_run_config(spark, sf_dir))
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_build_table(
            spark, f"{output}/{name}", functools.partial(stage, spark, docs, sf_dir)
        )
    return docs


def _build_run_config(spark: SparkSession, sf_dir: str) -> dict:
    return {
        "stages": [name for name, _ in STAGES],
        "input": fingerprint_input(
            spark, [f"{sf_dir}/{name}.parquet" for name in INPUT_TABLES]
        ),
        "tokenizer": hashlib.sha256(
            Path(tokenizer_file(PIECE_MODEL)).read_bytes()
        ).hexdigest(),
    }


def get_stage_counts(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Return input and output row counts for each ``stage`` of the completed run in ``output``."""
    stage_names = [name for name, _ in STAGES]
    stage_dfs = (spark.read.parquet(f"{output}/{name}") for name in stage_names)
    counts = [df.count() for df in (read_table(spark, sf_dir, "documents"), *stage_dfs)]
    rows = [
        (name, *pair)
        for name, pair in zip(stage_names, itertools.pairwise(counts), strict=True)
    ]
    return create_small_df(spark, rows, "stage string, n_given long, n_kept long")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("--tables", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("fourfold corpus pipeline")
    run(spark, args.tables, args.output)
    get_stage_counts(spark, args.tables, args.output).show()


if __name__ == "__main__":
    main()
