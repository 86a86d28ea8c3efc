"""Queries for the vocabulary and the co-occurrence matrix of a corpus."""

from pyspark.sql import DataFrame, SparkSession

from fourfold.execution import new_scratch_path, repartition_small_scan
from fourfold.operators import cooccurrence as matrix
from fourfold.operators import estimates
from fourfold.operators import vocabulary as words
from fourfold.plans.staging import replay_lines
from fourfold.sources.tables import load_table, write_result
from fourfold.streaming.word_counts import current_word_counts, start_word_counts

SIZING_CUTOFFS = (0, 1, 5, 20, 100)


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        load_table(spark, data_dir, "corpus_lines").drop("file_name"), "line_id"
    )


def _encode_corpus(
    spark: SparkSession, data_dir: str, freq_cutoff: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary of words above ``freq_cutoff`` and the lines encoded with it."""
    lines = corpus_lines(spark, data_dir)
    vocabulary = words.build_vocabulary(words.word_counts(lines), freq_cutoff)
    return vocabulary, words.encode_lines(lines, vocabulary)


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lowercased token with its line id and position."""
    return words.tokenize(corpus_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and write the result sorted by descending frequency."""
    counts = words.word_counts(corpus_lines(spark, data_dir))
    return write_result(
        words.sort_by_frequency(counts), new_scratch_path(spark, "word-counts")
    )


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the vocabulary table, with dense ids ordered by descending frequency."""
    counts = words.word_counts(corpus_lines(spark, data_dir))
    return write_result(
        words.build_vocabulary(counts), new_scratch_path(spark, "vocabulary")
    )


def encode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each line as an array of word ids."""
    return _encode_corpus(spark, data_dir)[1]


def context_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each token with up to 15 preceding tokens on its line, weighted by inverse distance."""
    return matrix.context_pairs(encode_lines(spark, data_dir))


def cooccurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the lower triangle of the co-occurrence matrix for all words."""
    cells = matrix.cooccurrence(encode_lines(spark, data_dir))
    return write_result(cells, new_scratch_path(spark, "cooccurrence"))


def training_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence cells with training weights, excluding rare words before pairing."""
    vocabulary, encoded = _encode_corpus(spark, data_dir, words.DEFAULT_FREQ_CUTOFF)
    cells = matrix.weight_cooccurrence(matrix.cooccurrence(encoded))
    with_words = matrix.attach_words(cells, vocabulary, i="main_word", j="context_word")
    return with_words.select("i", "j", "main_word", "context_word", "x", "weight")


def cooccurrence_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vocabulary and matrix sizes at five frequency cutoffs."""
    vocabulary, encoded = _encode_corpus(spark, data_dir)
    return matrix.cooccurrence_size(
        matrix.cooccurrence(encoded), vocabulary, SIZING_CUTOFFS
    )


def top_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent word's top ten context words by weighted co-occurrence."""
    vocabulary, encoded = _encode_corpus(spark, data_dir, words.DEFAULT_FREQ_CUTOFF)
    return matrix.top_context_words(matrix.cooccurrence(encoded), vocabulary)


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words incrementally by replaying the corpus files as a stream."""
    output_path = replay_lines(spark, data_dir, "corpus_lines", start_word_counts)
    return current_word_counts(spark, output_path)


def approx_corpus_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary and matrix sizes without building either."""
    return estimates.estimate_corpus_sizes(corpus_lines(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the corpus, with approximate counts."""
    return estimates.frequent_words(corpus_lines(spark, data_dir))
