import math
from collections import defaultdict
from fractions import Fraction
from statistics import mean, variance

import pytest

from fourfold.execution import create_small_df
from fourfold.operators.unequal_variances import unequal_variance_tests
from fourfold.plans.variance import anova_unequal_variances
from fourfold.sources.tables import load_table
from tests.support import collect_sorted_rows


def compute_reference_statistics(groups: list[list[Fraction]]) -> tuple:
    """Return group count, sample size, Bartlett's statistic, Welch's F and its denominator df."""
    k, n = len(groups), sum(map(len, groups))
    weights = [Fraction(float(len(group) / variance(group))) for group in groups]
    weighted_groups = list(zip(weights, groups, strict=True))
    weighted_mean = sum(
        weight * mean(group) for weight, group in weighted_groups
    ) / sum(weights)
    ms_between = sum(
        weight * (mean(group) - weighted_mean) ** 2 for weight, group in weighted_groups
    ) / (k - 1)
    welch_correction_term = sum(
        (1 - weight / sum(weights)) ** 2 / (len(group) - 1)
        for weight, group in weighted_groups
    )
    pooled_variance = sum((len(group) - 1) * variance(group) for group in groups) / (
        n - k
    )
    log_ratio = sum(
        (len(group) - 1) * math.log(pooled_variance / variance(group))
        for group in groups
    )
    bartlett_correction = 1 + (
        sum(1 / (len(group) - 1) for group in groups) - 1 / (n - k)
    ) / (3 * (k - 1))
    welch_f = ms_between / (1 + 2 * (k - 2) * welch_correction_term / (k * k - 1))
    return (
        k,
        n,
        log_ratio / bartlett_correction,
        float(welch_f),
        float((k * k - 1) / (3 * welch_correction_term)),
    )


@pytest.mark.parametrize("offset", [0, 10**9 + 5628])
def test_three_groups_match_closed_form_at_any_offset(spark, offset):
    nonconstant_groups = {"a": [1, 2, 3, 2], "b": [4, 9, 20], "c": [5, 7]}
    groups = nonconstant_groups | {"single": [3], "constant": [8, 8], None: [1, 5]}
    rows = [
        (name, float(value + offset))
        for name, values in groups.items()
        for value in values
    ]
    observations_df = create_small_df(spark, rows, "grp string, value double")
    *sizes, bartlett_stat, welch_f, dof = compute_reference_statistics(
        [[*map(Fraction, values)] for values in nonconstant_groups.values()]
    )
    p_values = math.exp(-bartlett_stat / 2), (1 + 2 * welch_f / dof) ** (-dof / 2)
    expected = pytest.approx((*sizes, bartlett_stat, welch_f, dof, *p_values))
    assert collect_sorted_rows(
        unequal_variance_tests(observations_df, "grp", "value")
    ) == [expected]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_studies_with_multiple_nonconstant_groups_match_reference(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    studies = defaultdict(lambda: defaultdict(list))
    observations_df = (
        load_table(spark, tables_dir, "observations").drop("measured_at").dropna()
    )
    for study, group, value in observations_df.filter(
        "abs(value) < double('inf')"
    ).collect():
        studies[study][group].append(Fraction(value))
    expected = []
    for study, groups in sorted(studies.items()):
        if (
            len(
                nonconstant_groups := [
                    values for values in groups.values() if min(values) < max(values)
                ]
            )
            > 1
        ):
            expected.append(
                pytest.approx(
                    (study, *compute_reference_statistics(nonconstant_groups)),
                    abs=1e-9,
                    rel=1e-6,
                )
            )
    actual = collect_sorted_rows(anova_unequal_variances(spark, tables_dir))
    assert [row[:-2] for row in actual] == expected
    assert all(0 <= p_value <= 1 for row in actual for p_value in row[-2:])
