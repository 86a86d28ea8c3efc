"""Corpus queries over a directory of Parquet tables, each called as ``query(spark, data_dir)``.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    inline,
    sha2,
    size,
    sort_array,
    transform,
)

from fourfold.execution import new_scratch_path, create_small_df
from fourfold.llm.arrays import unpack_list_array, struct_array
from fourfold.llm.decontamination import find_contamination
from fourfold.llm.embedding_dedup import group_similar_embeddings
from fourfold.llm.jaccard_join import group_by_jaccard
from fourfold.llm.link_recall import evaluate_link_recall
from fourfold.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from fourfold.llm.secret_scan import BASE_RULES, scan_secrets
from fourfold.llm.sentence_pieces import encode_documents
from fourfold.llm.spans import format_spans
from fourfold.llm.token_counts import WordPieceCounter, count_tokens
from fourfold.llm.token_records import read_token_records, write_token_records
from fourfold.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fourfold.llm.url_filter import apply_url_rules

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _build_span_report(found: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets using a new ledger. Return per-document counts and a digest for
    the base kinds, plus all spans as ``kind:start:end``.
    """
    findings = scan_secrets(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "ledger")
    )
    return _build_span_report(findings, [rule.kind for rule in BASE_RULES])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents (Jaccard >= 0.75 on five-word shingles)."""
    groups = group_by_jaccard(
        read_table(spark, data_dir, "documents"), count_links=True
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir, "documents"), model_path, verify=True
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a word 10-gram from a benchmark item, and report
    the number of matched items and a digest of their ids.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def is_held_out() -> Column:
    """Return true for the 20% of document ids whose labels must be excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score, prediction (threshold 0.5) and toxic ``start:end`` spans."""
    model = train_toxicity_model(spark, data_dir)
    spans = transform("spans", lambda span: concat_ws(":", span["start"], span["end"]))
    return score_toxicity(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(spans, ",").alias("spans"),
    )


def token_record_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records and read them back. Return each document's global token
    offset, token count, and the CRC-32 of its ids as little-endian 32-bit integers.
    """

    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bounds, ids in map(unpack_list_array, batches):
            checksums = [
                zlib.crc32(tokens)
                for tokens in np.split(ids.astype("<u4"), bounds[1:])[:-1]
            ]
            yield struct_array(
                n_tokens=np.diff(bounds), ids_crc32=np.array(checksums, np.int64)
            )

    records_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_records(
        docs, records_dir, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    )
    digests = arrow_udf(compute_digests, "n_tokens long, ids_crc32 long")("token_ids")
    return read_token_records(spark, records_dir).select(
        "doc_id", "start", inline(array(digests))
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for PII. Return per-document counts and a digest for the base kinds, plus all
    spans as ``kind:start:end``.
    """
    findings = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        findings, [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9), duplicate group and keep flag."""
    return group_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def embedding_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the link recall of ``embedding_duplicates`` on a 1-in-20 sample of ids."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return evaluate_link_recall(embeddings, group_similar_embeddings(embeddings))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words, greedy word pieces and unknown words per document using a 32k vocabulary."""
    counter = WordPieceCounter.load(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), counter)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and verdict."""
    rules = create_small_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)
