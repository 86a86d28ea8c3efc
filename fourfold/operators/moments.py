"""Mergeable per-group summary statistics that are numerically stable for large values.

A summary has these columns:

- ``n``: the number of values
- ``anchor``: a coarsely rounded reference point near the values, 0 for ordinary magnitudes
- ``excess``: the sum of (value - anchor)
- ``ss``: the sum of squared deviations from the mean
- ``low`` and ``high``: the minimum and maximum, used as an exact test for constant groups

A double near 10^9 has a resolution of only 10^-7, too coarse for the squared differences between
means in ANOVA. Offsets from an anchor are about 60,000 times more precise, and do not require an
extra pass over the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fourfold.functions.numbers import all_not_null, is_finite, quote_identifier

SUMMARY_SCHEMA = (
    "n bigint, anchor double, excess double, ss double, low double, high double"
)

# Anchors are multiples of _ANCHOR_STEP with at most _ANCHOR_BITS significant bits. Low anchor
# cardinality keeps the first aggregation effective even when a group's values are widely spread.
_ANCHOR_STEP = 8192
_ANCHOR_BITS = 16


def _anchor_sql(value: str, coarser_bits: int = 0) -> str:
    """Build SQL for the anchor nearest to ``value``. Veltkamp splitting keeps its leading bits."""
    scaled = f"({value}) * {2 ** (53 - _ANCHOR_BITS + coarser_bits) + 1}D"
    leading_bits = f"nanvl({scaled} - ({scaled} - ({value})), {value})"
    step = _ANCHOR_STEP << coarser_bits
    return f"rint({leading_bits} / {step}) * {step}"


def weighted_ss_sql(total: str, n: str = "n") -> str:
    """Build SQL for the sum of n * (mean - pooled mean)^2, where each row's mean is total / n.

    Spark has no weighted variance. Two covariances give it in a single aggregation, without the
    catastrophic cancellation of the naive sum-of-squares formula.
    """
    mean = f"({total}) / {n}"
    pooled_mean = f"sum({total}) / sum({n})"
    ss = f"count(*) * (covar_pop({total}, {mean}) - {pooled_mean} * covar_pop({n}, {mean}))"
    return f"greatest({ss}, 0D)"


# Close means on opposite sides of an anchor boundary share a half-resolution anchor, which has
# different boundaries. Means that share neither are too far apart for cancellation to matter.
_WIDE_ANCHOR = _anchor_sql("anchor + excess / n", coarser_bits=1)

# Aggregate expression for the between-group sum of squares, with one summary per group.
SS_BETWEEN = f"""CASE
    WHEN count(*) < 2 THEN 0D
    WHEN min(anchor) = max(anchor) THEN {weighted_ss_sql("excess")}
    WHEN min({_WIDE_ANCHOR}) = max({_WIDE_ANCHOR})
        THEN {weighted_ss_sql(f"n * (anchor - {_WIDE_ANCHOR}) + excess")}
    ELSE {weighted_ss_sql("n * anchor + excess")}
END"""


def summarize(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one summary per key, excluding rows with a null key or a non-finite value."""
    return merge_summaries(partial_summaries(df, keys, value_col), keys)


def partial_summaries(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one partial summary per key and anchor, for callers that merge them downstream."""
    valid_df = df.filter(all_not_null(*keys) & is_finite(value_col))
    value_sql = f"double({quote_identifier(value_col)})"
    anchored_df = valid_df.selectExpr(
        *map(quote_identifier, keys),
        f"{value_sql} AS measured",
        f"{_anchor_sql(value_sql)} AS anchor",
    )
    return anchored_df.groupBy(*keys, "anchor").agg(
        expr("count(*) AS n"),
        expr("sum(measured - anchor) AS excess"),
        expr("count(*) * var_pop(measured - anchor) AS ss"),
        expr("min(measured) AS low"),
        expr("max(measured) AS high"),
    )


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], add: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries into one per key. The ``add`` columns are summed."""
    merged_df = summaries.groupBy(*keys).agg(
        expr("sum(n) AS n"),
        expr("sum(n * anchor) AS anchors"),
        expr("sum(excess) AS excess"),
        expr(f"if(min(low) = max(high), 0D, sum(ss) + {SS_BETWEEN}) AS ss"),
        expr("min(low) AS low"),
        expr("max(high) AS high"),
        *(F.sum(name).alias(name) for name in add),
    )
    # Anchors have few enough significant bits that their sums and differences are exact.
    return merged_df.withColumn("anchor", expr(_anchor_sql("anchors / n"))).selectExpr(
        *map(quote_identifier, keys),
        "n",
        "anchor",
        "(anchors - n * anchor) + excess AS excess",
        "ss",
        "low",
        "high",
        *add,
    )


def finalize_summaries(summaries: DataFrame) -> DataFrame:
    """Convert summaries to ``n``, ``total``, ``total_sq``, ``mean`` and population ``variance``."""
    mean = "if(low = high, low, anchor + excess / n)"
    return summaries.selectExpr(
        "* EXCEPT (anchor, excess, ss, low, high)",
        "n * anchor + excess AS total",
        f"ss + n * pow({mean}, 2) AS total_sq",
        f"{mean} AS mean",
        "ss / n AS variance",
    )


def group_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the count, sum, sum of squares, mean and population variance of each group."""
    return finalize_summaries(summarize(df, keys, value_col))


def group_moments(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's count, sum and sum of squares, all additive across groups."""
    value = col(value_col).cast("double")
    return (
        df.filter(all_not_null(*keys) & is_finite(value_col))
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("total_sq"),
        )
    )
