import random
from fractions import Fraction

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from fourfold.execution import create_small_df
from fourfold.jobs.anova import analyse_files
from fourfold.operators.anova import one_way_anova, variance_decomposition
from fourfold.operators.moments import group_stats
from tests.support import INF, NAN, collect_sorted_rows, write_files

EXAMPLE_GROUPS = {"a": [1, 2, 3], "b": [4, 6], "c": [8]}


def make_observations(spark, studies):
    rows = [
        (study, group, None if value is None else float(value))
        for study, groups in enumerate(studies)
        for group, values in groups.items()
        for value in values
    ]
    return create_small_df(spark, rows, "study int, grp string, value double")


def run_one_way_anova(spark, groups):
    return tuple(
        one_way_anova(make_observations(spark, [groups]), "grp", "value").first()
    )


def exact_sums_of_squares(groups):
    exact_groups = [list(map(Fraction, values)) for values in groups.values()]
    means = [sum(values) / len(values) for values in exact_groups]
    grand_mean = sum(map(sum, exact_groups)) / sum(map(len, exact_groups))
    pairs = list(zip(exact_groups, means, strict=True))
    ss_within = sum((value - mean) ** 2 for values, mean in pairs for value in values)
    return float(ss_within), float(
        sum(len(values) * (mean - grand_mean) ** 2 for values, mean in pairs)
    )


def test_anova_ignores_nulls_and_non_finite_values(spark):
    groups = {**EXAMPLE_GROUPS, "d": [None, NAN, INF, -INF], None: [100]}
    assert run_one_way_anova(spark, groups) == pytest.approx((3, 6, 4, 30, 11.25))


@pytest.mark.parametrize(
    "groups",
    [{}, {"a": [1, 2]}, {"a": [1], "b": [2]}, {"a": [0.1] * 49, "b": [1e9 + 0.7] * 23}],
    ids=["no values", "one group", "single values", "constant groups"],
)
def test_f_statistic_is_null_when_undefined(spark, groups):
    assert run_one_way_anova(spark, groups)[-1] is None


def test_variance_decomposition_matches_worked_example(spark):
    decomposition_df = variance_decomposition(
        make_observations(spark, [EXAMPLE_GROUPS]), "grp", "value"
    )
    expected = [("a", 3, 4, -2, 2, 12), ("b", 2, 4, 1, 2, 2), ("c", 1, 4, 4, 0, 16)]
    assert collect_sorted_rows(decomposition_df) == [
        pytest.approx(row) for row in expected
    ]


def test_variance_is_numerically_stable_at_large_offsets(spark):
    shifted_df = make_observations(
        spark, [{"a": [1e9 + 1, 1e9 + 2, 1e9 + 3], "b": [1e300]}]
    )
    stats = collect_sorted_rows(
        group_stats(shifted_df, ["grp"], "value"), "mean", "variance"
    )
    assert stats == [(1e9 + 2, pytest.approx(2 / 3, rel=1e-10)), (1e300, 0.0)]


_VALUES_STRATEGY = st.lists(
    st.integers(-5000, 5000).map(lambda x: x / 1000), min_size=1, max_size=30
)
_STUDIES_STRATEGY = st.lists(
    st.dictionaries(st.sampled_from("abcde"), _VALUES_STRATEGY, min_size=1), min_size=5
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(_STUDIES_STRATEGY)
def test_sums_of_squares_match_exact_arithmetic_at_any_offset(spark, base_studies):
    studies = [
        {
            group: [offset + scale * value for value in values]
            for group, values in groups.items()
        }
        for groups in base_studies
        for offset, scale in ((0, 1), (1e9, 1), (-1e12, 1), (4096, 1), (0, 1e6))
    ]
    anova_df = one_way_anova(
        make_observations(spark, studies), "grp", "value", by=["study"]
    )
    for study, *sums in collect_sorted_rows(
        anova_df, "study", "ss_within", "ss_between"
    ):
        assert sums == pytest.approx(
            exact_sums_of_squares(studies[study]), rel=1e-7, abs=1e-7
        )


@pytest.mark.parametrize("centre", [5632, 10**9 + 5632, 10**9 - 2560, -(2**40) - 2**24])
def test_sums_of_squares_for_large_unbalanced_groups_at_anchor_boundary(spark, centre):
    rng = random.Random(1)
    groups = {
        group: [centre + round(rng.gauss(0, 400)) / 4096 for _ in range(size)]
        for group, size in {"a": 9000, "b": 3000, "c": 500}.items()
    }
    expected = pytest.approx(exact_sums_of_squares(groups), rel=1e-7, abs=1e-7)
    assert run_one_way_anova(spark, groups)[2:4] == expected


def test_anova_accepts_integer_values_and_arbitrary_column_names(spark):
    rows = [
        (group, value) for group, values in EXAMPLE_GROUPS.items() for value in values
    ]
    for group_col, value_col in (("the group", "n"), ("anchor", "the value")):
        df = spark.createDataFrame(rows, [group_col, value_col])
        assert one_way_anova(df, group_col, value_col).first().f_stat == pytest.approx(
            11.25
        )


def test_job_writes_result_and_counts_malformed_lines(spark, tmp_path):
    files = {"1.txt": "group,value\na,1\nb,4\nc,8\n", "2.txt": "a,2\na,3,late\n\nb,6"}
    analyse_files(spark, write_files(tmp_path / "in", files), f"{tmp_path}/out")
    (actual,) = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/result"))
    assert actual == pytest.approx((3, 6, 4, 30, 11.25, 2))
