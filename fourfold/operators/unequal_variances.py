"""Bartlett's test for equal variances (1937) and Welch's ANOVA for equal means (1951).

The standard F test assumes equal variances, and has an inflated false positive rate when small
groups have the highest variance. Both tests need only group summaries, so the input is read once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fourfold.execution import checkpoint_df
from fourfold.functions.numbers import is_finite
from fourfold.functions.tails import f_test_p_value
from fourfold.operators.lookup import lookup_join
from fourfold.operators.moments import summarize


def unequal_variance_tests(
    df: DataFrame, group_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run both tests per study (``by`` key), also returning group count ``k`` and row count ``n``.

    ``bartlett_stat`` and ``bartlett_p`` test for equal variances. ``welch_f`` and ``welch_p`` test
    for equal means, with k - 1 and ``welch_df`` degrees of freedom. Rows with a null key or a
    non-finite value are excluded, as are zero-variance groups, whose weight is undefined. Studies
    with fewer than two remaining groups are omitted.
    """
    study_keys = list(by) or ["only_study"]
    input_df = df.select(
        *by, col(group_col).alias("tested_group"), col(value_col).alias("tested_value")
    )
    groups = summarize(input_df, [*by, "tested_group"], "tested_value")
    weight = expr("try_divide(n, try_divide(ss, n - 1))")
    groups = groups.withColumns({"only_study": lit(0), "weight": weight})
    groups = checkpoint_df(groups.filter(is_finite("weight")).filter("weight > 0"))
    studies = groups.groupBy(study_keys).agg(
        expr("sum(weight) AS all_weight"),
        expr("sum(ss) / sum(n - 1) AS pooled"),
        expr("max(struct(weight, anchor, excess / n AS offset)) AS heaviest"),
    )
    origin_cols = {
        "origin": col("heaviest.anchor"),
        "origin_offset": col("heaviest.offset"),
    }
    joined_df = lookup_join(
        groups,
        studies.withColumns(origin_cols).drop("heaviest"),
        study_keys,
        reread=True,
    )

    # Centre on the highest-weight group's mean to limit cancellation in the sum of squares.
    deviation = expr("(anchor - origin) + (excess / n - origin_offset)")
    sums = joined_df.withColumn("distance", deviation).groupBy(study_keys)
    sums = sums.agg(
        expr("count(*) AS k"),
        expr("sum(n) AS n"),
        expr("sum(weight * distance * distance) AS squares"),
        expr(
            "sum(weight * distance) * sum(weight / all_weight * distance) AS centring"
        ),
        expr("sum(pow(1 - weight / all_weight, 2) / (n - 1)) AS doubt"),
        expr("sum((n - 1) * (ln(pooled) - ln(n / weight))) AS log_ratio"),
        expr("sum(1 / (n - 1)) - 1 / sum(n - 1) AS bias"),
    )
    stats = sums.filter("k > 1").withColumn(
        "welch_df", expr("(pow(k, 2) - 1) / (3 * doubt)")
    )
    stats = stats.select(
        *by,
        "k",
        "n",
        expr("greatest(log_ratio, 0D) / (1 + bias / (3 * (k - 1))) AS bartlett_stat"),
        expr(
            "(squares - centring) / (k - 1) / (1 + 2 * (k - 2) / (3 * welch_df)) AS welch_f"
        ),
        "welch_df",
    )
    dof = col("k") - 1
    return stats.withColumns(
        {
            "bartlett_p": f_test_p_value(
                col("bartlett_stat") / dof, dof, lit(math.inf)
            ),
            "welch_p": f_test_p_value(col("welch_f"), dof, col("welch_df")),
        }
    )
