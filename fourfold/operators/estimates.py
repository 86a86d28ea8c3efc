"""Single-pass estimates for sizing a job, using fixed-size sketches instead of per-key state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, transform, xxhash64

from fourfold.functions.numbers import double_array_literal
from fourfold.functions.text import tokens
from fourfold.operators.blocks import filter_valid_ratings
from fourfold.operators.cooccurrence import WINDOW
from fourfold.operators.features import feature_name, unpivot_features
from fourfold.operators.vocabulary import tokenize


def _approx_distinct_sql(expr: str) -> str:
    """Build SQL for a HyperLogLog count with 2^14 registers (standard error of about 0.8%)."""
    return f"hll_sketch_estimate(hll_sketch_agg({expr}, 14))"


def estimate_rating_sizes(ratings: DataFrame) -> DataFrame:
    """Return the exact rating count and approximate distinct counts of users, items and pairs."""
    return filter_valid_ratings(ratings).selectExpr(
        "count(*) AS n_ratings",
        f"{_approx_distinct_sql('user_id')} AS n_users",
        f"{_approx_distinct_sql('item_id')} AS n_items",
        f"{_approx_distinct_sql('xxhash64(user_id, item_id)')} AS n_pairs",
    )


def estimate_corpus_sizes(lines: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return exact token and pair counts, and approximate distinct word and matrix cell counts."""
    # Distance 0 represents the token itself.
    pairs = (
        lines.select(
            transform(tokens("line"), lambda word: xxhash64(word)).alias("hashes")
        )
        .selectExpr("hashes", "posexplode_outer(hashes) AS (pos, own)")
        .selectExpr("*", f"explode(sequence(0, {window})) AS distance")
        .filter("distance <= pos")
        .selectExpr("distance", "own", "hashes[pos - distance] AS earlier")
    )
    cell_hash_sql = "xxhash64(greatest(own, earlier), least(own, earlier))"
    return pairs.selectExpr(
        "count_if(distance = 0) AS n_tokens",
        "count_if(distance > 0) AS n_pairs",
        f"{_approx_distinct_sql('if(distance = 0, own, NULL)')} AS n_words",
        f"{_approx_distinct_sql(f'if(distance > 0, {cell_hash_sql}, NULL)')} AS n_cells",
    )


def frequent_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Return all words with a relative frequency of at least ``support``, and none below half that.

    A frequent-items sketch with m counters overcounts by less than 3/m of the tokens, which is a
    quarter of ``support`` here. A threshold of 0.75 * ``support`` therefore meets both guarantees.
    """
    sketch_sql = f"approx_top_k(word, {round(2 / support)}, {round(12 / support)})"
    return (
        tokenize(lines, keep=())
        .selectExpr(f"{sketch_sql} AS candidates", "count(*) AS n_tokens")
        .selectExpr("inline(candidates) AS (word, est_freq)", "n_tokens")
        .filter(col("est_freq") >= 0.75 * support * col("n_tokens"))
    )


def feature_bins(
    readings: DataFrame, n_bins: int = 32, accuracy: int = 1000
) -> DataFrame:
    """Estimate each feature's inner quantile bin edges, with relative rank error 1/``accuracy``."""
    quantiles = double_array_literal(edge / n_bins for edge in range(1, n_bins))
    return (
        unpivot_features(readings)
        .groupBy("feature_no")
        .agg(
            F.expr("count(value) AS n_observed"),
            F.expr(f"percentile_approx(value, {quantiles}, {accuracy}) AS edges"),
        )
        .select(feature_name(), "n_observed", posexplode("edges").alias("pos", "edge"))
        .selectExpr("feature", "pos + 1 AS edge_no", "n_observed", "edge")
    )
