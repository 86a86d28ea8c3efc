"""Tests for the physical plan properties that the queries rely on at scale."""

import pytest

from fourfold.operators.vocabulary import build_vocabulary, encode_lines, word_counts
from fourfold.plans import corpus, ratings, sensors, variance
from fourfold.sources.tables import load_table
from tests.support import get_executed_plan, collect_sorted_rows


def test_anova_by_study_uses_single_pruned_scan_without_join_or_sort(
    spark, small_tables
):
    plan = get_executed_plan(variance.anova_by_study(spark, small_tables))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<study_id:bigint,grp:string,value:double>" in plan
    assert "PushedFilters: [IsNotNull(" in plan
    assert not any(operator in plan for operator in ("Join", "Window", "Sort"))


def test_activity_filter_is_pushed_down_to_scan(spark, small_tables):
    plan = get_executed_plan(sensors.activity_label_counts(spark, small_tables))
    assert (
        "In(activity" in plan
        and "ReadSchema: struct<subject:bigint,activity:int>" in plan
    )


def test_top_context_words_applies_partial_limit_before_shuffle(spark, small_tables):
    plan = get_executed_plan(corpus.top_context_words(spark, small_tables))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("query", [corpus.context_pairs, corpus.training_cells])
def test_word_pair_queries_use_single_vectorized_lookup(spark, small_tables, query):
    plan = get_executed_plan(query(spark, small_tables))
    assert plan.count("Python") == plan.count("ArrowEvalPython") == 1
    for operator in (
        "InArrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "collect_list",
    ):
        assert operator not in plan


def test_encode_lines_avoids_shuffle_and_fallback_scans_once(
    spark, small_tables, broadcast_budget
):
    lines_df = load_table(spark, small_tables, "corpus_lines")
    vocabulary = build_vocabulary(word_counts(lines_df))
    broadcast_encoded_df = encode_lines(lines_df, vocabulary)
    assert "Exchange" not in get_executed_plan(broadcast_encoded_df)
    broadcast_budget(0)
    join_encoded_df = encode_lines(lines_df, vocabulary)
    assert get_executed_plan(join_encoded_df).count(
        "FileScan"
    ) == 1 and collect_sorted_rows(join_encoded_df) == collect_sorted_rows(
        broadcast_encoded_df
    )


@pytest.mark.parametrize(
    "query",
    [
        variance.variance_decomposition,
        variance.anova_rating_effects,
        ratings.assign_users,
        ratings.cluster_profiles,
        sensors.activity_examples_absolute,
        sensors.subject_folds,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_tables, query
):
    plan = get_executed_plan(query(spark, small_tables))
    for operator in ("Python", "InArrow", "Cartesian", "NestedLoop", "SinglePartition"):
        assert operator not in plan
