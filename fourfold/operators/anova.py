"""One-way analysis of variance (ANOVA).

Every aggregation in the test uses map-side combining, so neither a very large group nor a study
with many groups is concentrated in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lit

from fourfold.execution import checkpoint_df
from fourfold.functions.numbers import quote_identifier
from fourfold.functions.tails import f_test_p_value, t_test_p_value
from fourfold.operators.lookup import compute_salt_counts, lookup_join, salted_join
from fourfold.operators.moments import SS_BETWEEN, merge_summaries, summarize

RESULT_SCHEMA = "k bigint, n bigint, ss_within double, ss_between double, f_stat double"


def one_way_anova(
    df: DataFrame, group_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Test whether the mean of ``value_col`` differs between groups, for each value of ``by``.

    Returns ``by``, the group count ``k``, the observation count ``n``, ``ss_within``, ``ss_between``
    and ``f_stat``. The statistic is null with fewer than two groups or zero within-group variance.
    Without ``by``, the result always has one row.
    """
    observations = df.select(
        *by, col(group_col).alias("tested_group"), col(value_col).alias("tested_value")
    )
    return anova_from_summaries(
        summarize(observations, [*by, "tested_group"], "tested_value"), by
    )


def anova_from_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``one_way_anova`` from per-group summary statistics."""
    sums = summaries.groupBy(*by).agg(
        expr("count(*) AS k"),
        expr("coalesce(sum(n), 0) AS n"),
        expr("coalesce(sum(ss), 0D) AS ss_within"),
        expr(f"{SS_BETWEEN} AS ss_between"),
    )
    f_stat = "try_divide(try_divide(ss_between, k - 1), try_divide(ss_within, n - k))"
    return sums.withColumn("f_stat", expr(f_stat))


def fill_missing_tests(results: DataFrame, key: str, expected: Sequence) -> DataFrame:
    """Add a row of zero counts and sums for each ``expected`` value of ``key`` with no result."""
    placeholders = results.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(expected))).alias(key)
    )
    metric_cols = [name for name in results.columns if name != key]
    return (
        results.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(key)
        .agg(*(F.max(name).alias(name) for name in metric_cols))
        .fillna(0, ["k", "n", "ss_within", "ss_between"])
    )


def variance_decomposition(
    df: DataFrame, group_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's effect and its contribution to both sums of squares of its ``by`` study."""
    study_keys = list(by) or ["only_study"]
    group_stats = checkpoint_df(
        summarize(df, [*by, group_col], value_col).withColumn("only_study", lit(0))
    )
    study_stats = merge_summaries(group_stats, study_keys).selectExpr(
        *map(quote_identifier, study_keys),
        "anchor AS grand_anchor",
        "excess / n AS grand_offset",
    )
    effect = "(anchor - grand_anchor) + (excess / n - grand_offset)"
    return lookup_join(group_stats, study_stats, study_keys, reread=True).selectExpr(
        *map(quote_identifier, [*by, group_col]),
        "n",
        "grand_anchor + grand_offset AS grand_mean",
        f"{effect} AS effect",
        "ss AS ss_within",
        f"n * pow({effect}, 2) AS ss_between",
    )


def pairwise_tests(
    df: DataFrame, group_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a t-test for each group pair (``grp_a`` < ``grp_b``) in every study with an F statistic.

    The tests use the study's pooled variance. ``p_adjusted`` is Bonferroni-corrected, and
    ``study_p`` is the p-value of the F-test. Output size is quadratic in a study's group count, so
    large studies are salted across tasks in proportion to their share of the pairs.
    """
    study_keys = list(by) or ["only_study"]
    observations = df.select(
        *by, col(group_col).alias("tested_group"), col(value_col).alias("tested_value")
    )
    group_stats = summarize(observations, [*by, "tested_group"], "tested_value")
    group_stats = checkpoint_df(group_stats.withColumn("only_study", lit(0)))
    k = col("k")
    residual_dof = col("n") - col("k")
    tests = anova_from_summaries(group_stats, study_keys).filter(isnotnull("f_stat"))
    tests = tests.select(
        *study_keys,
        (k * (k - 1) / 2).alias("n_pairs"),
        residual_dof.alias("freedom"),
        (col("ss_within") / residual_dof).alias("variance"),
        f_test_p_value(col("f_stat"), k - 1, residual_dof).alias("study_p"),
    )
    tests = checkpoint_df(tests)

    def select_with_suffix(suffix: str) -> DataFrame:
        aliases = {
            "tested_group": "grp",
            "n": "n",
            "anchor": "anchor",
            "excess / n": "offset",
        }
        renamed = (
            f"{source} AS {target}_{suffix}" for source, target in aliases.items()
        )
        return group_stats.selectExpr(*map(quote_identifier, study_keys), *renamed)

    left_groups = lookup_join(select_with_suffix("a"), tests, study_keys, reread=True)
    pairs = salted_join(
        left_groups,
        select_with_suffix("b"),
        study_keys,
        salts=compute_salt_counts(tests, [study_keys], "n_pairs")[0],
    )
    return (
        pairs.filter("grp_a < grp_b")
        .withColumn("mean_diff", expr("(anchor_a - anchor_b) + (offset_a - offset_b)"))
        .withColumn(
            "t_stat", expr("mean_diff / sqrt(variance) / sqrt(1 / n_a + 1 / n_b)")
        )
        .withColumn("p_value", t_test_p_value(col("t_stat"), col("freedom")))
        .selectExpr(
            *map(
                quote_identifier,
                [*by, "grp_a", "grp_b", "n_a", "n_b", "mean_diff", "t_stat", "p_value"],
            ),
            "least(p_value * n_pairs, 1D) AS p_adjusted",
            "study_p",
        )
    )
