import itertools
import math
from collections import defaultdict
from fractions import Fraction
from statistics import mean

import numpy as np
import pytest

from fourfold.execution import create_small_df
from fourfold.functions.tails import f_survival
from fourfold.operators.anova import pairwise_tests
from fourfold.plans import variance
from fourfold.sources.tables import load_table
from tests.support import collect_sorted_rows

F_STATISTICS = np.array([0, 1e-9, 0.3, 1, 1.01, 2.9, 3.1, 8, 40, 1e6, 1e200])


def compute_p_values(numerator_dof: float, denominator_dof: float) -> np.ndarray:
    return f_survival(
        *np.broadcast_arrays(F_STATISTICS, float(numerator_dof), float(denominator_dof))
    )


@pytest.mark.parametrize("freedom", [1, 2, 7, 500, 10**5, 10**7])
def test_f_survival_matches_closed_forms_for_two_degrees_of_freedom(freedom):
    p_numerator_2 = np.exp(-freedom / 2 * np.log1p(2 * F_STATISTICS / freedom))
    p_denominator_2 = -np.expm1(
        -freedom / 2 * np.log1p(2 / (freedom * F_STATISTICS + 1e-300))
    )
    np.testing.assert_allclose(
        [compute_p_values(2, freedom), compute_p_values(freedom, 2)],
        [p_numerator_2, p_denominator_2],
        atol=1e-8,
    )


def test_f_survival_matches_cauchy_normal_and_symmetric_cases():
    cauchy = 1 - 2 / np.pi * np.arctan(np.sqrt(F_STATISTICS))
    normal = [math.erfc(math.sqrt(value / 2)) for value in F_STATISTICS]
    np.testing.assert_allclose(
        [compute_p_values(1, 1), compute_p_values(1, 10**13)],
        [cauchy, normal],
        atol=1e-7,
    )
    assert compute_p_values(10**6, 10**6)[3] == pytest.approx(0.5, abs=1e-7)


@pytest.mark.parametrize("offset", [0, 10**9 + 5628])
def test_worked_example(spark, offset):
    rows = [
        (group, float(value + offset)) for group, value in zip("aabbc", [1, 3, 4, 6, 9])
    ]
    results = pairwise_tests(
        create_small_df(spark, rows, "grp string, value double"), "grp", "value"
    )
    expected = []
    for *pair, mean_diff, t in [
        ("a", "b", 2, 2, -3, -3 / 2**0.5),
        ("a", "c", 2, 1, -7, -7 / 3**0.5),
        ("b", "c", 2, 1, -4, -4 / 3**0.5),
    ]:
        p = 1 + t / math.sqrt(2 + t * t)
        expected.append(pytest.approx((*pair, mean_diff, t, p, 3 * p, 1 / (1 + 8.3))))
    assert collect_sorted_rows(results) == expected


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_returns_all_group_pairs_for_each_testable_study(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    studies = defaultdict(lambda: defaultdict(list))
    observations = (
        load_table(spark, tables_dir, "observations").drop("measured_at").dropna()
    )
    for study, group, value in observations.filter(
        "abs(value) < double('inf')"
    ).collect():
        studies[study][group].append(Fraction(value))
    expected = []
    for study, k, n, ss_within, *_ in collect_sorted_rows(
        variance.anova_by_study(spark, tables_dir).dropna()
    ):
        for (a, values_a), (b, values_b) in itertools.combinations(
            sorted(studies[study].items()), 2
        ):
            std_error = math.sqrt(
                ss_within / (n - k) * (1 / len(values_a) + 1 / len(values_b))
            )
            expected.append(
                (
                    study,
                    a,
                    b,
                    pytest.approx((mean(values_a) - mean(values_b)) / std_error),
                )
            )
    results = variance.anova_pairwise_tests(spark, tables_dir)
    assert (
        collect_sorted_rows(results, "study_id", "grp_a", "grp_b", "t_stat") == expected
    )
    for row in results.collect():
        assert 0 <= row.p_value <= row.p_adjusted <= 1
        assert len(studies[row.study_id]) > 2 or row.p_value == pytest.approx(
            row.study_p
        )
