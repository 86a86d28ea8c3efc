"""Sparse, distance-weighted word co-occurrence matrix."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    least,
    when,
)

from fourfold.operators.lookup import lookup_join
from fourfold.operators.vocabulary import DEFAULT_FREQ_CUTOFF

# Context window size: the maximum distance between co-occurring tokens, inclusive.
WINDOW = 15
# A cell's training weight is (x / X_MAX) ** ALPHA, capped at 1.
X_MAX = 100.0
ALPHA = 0.75
# Bytes of stored text per task, sized so that its few million pairs can be aggregated in memory.
TEXT_BYTES_PER_TASK = 2 << 20


def context_pairs(encoded: DataFrame, window: int = WINDOW) -> DataFrame:
    """Pair every entry of ``token_ids`` with each of up to ``window`` preceding entries.

    The other columns are kept, and ``pos``, ``distance``, ``word_id``, ``context_id`` and
    ``weight`` are added. Null entries count towards distances but form no pair. Pairs are generated
    within each row's array, with no join or shuffle.
    """
    if window < 1:
        raise ValueError("The window must reach at least one token.")
    return (
        encoded.selectExpr("*", "posexplode_outer(token_ids) AS (pos, word_id)")
        .filter("word_id IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {window})) AS distance")
        .selectExpr(
            "* EXCEPT (token_ids, word_id)",
            "word_id",
            "get(token_ids, pos - distance) AS context_id",
            "1 / distance AS weight",
        )
        .filter("context_id IS NOT NULL")
    )


def cooccurrence(encoded: DataFrame, window: int = WINDOW) -> DataFrame:
    """Sum 1/distance into ``x`` for each unordered pair of words, keyed ``i`` >= ``j``.

    Weights are scaled to whole numbers by a common denominator, so sums are exact and ties are
    preserved regardless of Spark's summation order. Distances above 20 would make the denominator
    too large, so their weights are summed as ordinary floating-point fractions.
    """
    denominator = math.lcm(*range(1, min(window, 20) + 1))
    return (
        context_pairs(encoded, window)
        .groupBy(
            greatest("word_id", "context_id").alias("i"),
            least("word_id", "context_id").alias("j"),
        )
        .agg(
            expr(f"sum({denominator} / distance) / {denominator} AS x"),
            expr("count(*) AS n_pairs"),
        )
    )


def prune_cooccurrence(
    cells: DataFrame, vocabulary: DataFrame, freq_above: int = DEFAULT_FREQ_CUTOFF
) -> DataFrame:
    """Keep the cells of one corpus whose words both occur more than ``freq_above`` times.

    Those words have the lowest ids and ``i`` is a cell's larger id, so a filter replaces a join.
    """
    vocab_size = vocabulary.agg(count_if(col("freq") > freq_above)).scalar()
    return cells.filter(col("i") < vocab_size)


def weight_cooccurrence(
    cells: DataFrame, x_max: float = X_MAX, alpha: float = ALPHA
) -> DataFrame:
    """Add the training ``weight``, which downweights rare pairs and caps frequent ones."""
    x = col("x")
    return cells.withColumn(
        "weight", when(x < x_max, (x / x_max) ** alpha).otherwise(1.0)
    )


def symmetrise_cooccurrence(cells: DataFrame) -> DataFrame:
    """Add the cell (j, i) for every off-diagonal cell (i, j)."""
    exploded = cells.selectExpr(
        "*", "explode(if(i = j, array(false), array(false, true))) AS swapped"
    )
    return exploded.withColumns(
        {"i": expr("if(swapped, j, i)"), "j": expr("if(swapped, i, j)")}
    ).drop("swapped")


def attach_words(cells: DataFrame, vocabulary: DataFrame, i: str, j: str) -> DataFrame:
    """Look up each cell's two words and add them as the columns named by ``i`` and ``j``."""
    for join_key, output_col in (("i", i), ("j", j)):
        words = vocabulary.selectExpr(
            f"word_id AS {join_key}", f"word AS {output_col}", "freq"
        )
        cells = lookup_join(cells, words.drop("freq"), [join_key], usage=words)
    return cells


def cooccurrence_size(
    cells: DataFrame, vocabulary: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute word, token and cell counts and total ``x`` at each frequency cutoff, in one pass."""
    counts_template = (
        "struct(count_if(freq > {0}), coalesce(sum(if(freq > {0}, freq, 0)), 0))"
    )
    vocab_counts = vocabulary.selectExpr(*map(counts_template.format, cutoffs)).first()
    sizes_sql = ", ".join(
        f"struct({cutoff} AS freq_above, {n_words}L AS n_words, {n_tokens}L AS n_tokens, "
        f"count_if(i < {n_words}) AS n_cells, coalesce(sum(if(i < {n_words}, x, 0)), 0) AS total_x)"
        for cutoff, (n_words, n_tokens) in zip(cutoffs, vocab_counts, strict=True)
    )
    return cells.selectExpr(f"array({sizes_sql}) AS sizes").select(inline("sizes"))


def top_context_words(
    cells: DataFrame, vocabulary: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return each word's ``top_k`` context words by descending ``x``, then descending frequency.

    Spark applies the limit within each task before the shuffle, so even a word that co-occurs with
    the whole vocabulary shuffles only ``top_k`` rows per task.
    """
    pairs = symmetrise_cooccurrence(cells.filter("i != j").select("i", "j", "x"))
    row_number = F.row_number().over(Window.partitionBy("i").orderBy(desc("x"), "j"))
    top_pairs = pairs.withColumn("place", row_number).filter(col("place") <= top_k)
    with_words = attach_words(top_pairs, vocabulary, i="word", j="partner")
    return with_words.select("word", "place", "partner", "x")
