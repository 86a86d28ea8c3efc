import pytest
from pyspark.sql.functions import col, count, create_map, desc, spark_partition_id

from fourfold.operators.lookup import (
    filter_by_keys,
    lookup_join,
    measure_table_size,
    salted_join,
)
from fourfold.operators.numbering import (
    add_row_numbers,
    renumber_within_groups,
    add_running_offsets,
)
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """A third of the rows have key 7; null and a key missing from the lookup table are also hot."""
    key_expr = "CASE 0 WHEN id % 3 THEN 7 WHEN id % 5 THEN NULL WHEN id % 4 THEN -1 ELSE id END"
    df = spark.range(900).selectExpr("id", f"{key_expr} AS key")
    return df, spark.range(600).selectExpr("id AS key", "concat('v', id) AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("budget", [10**6, 4000, 0])
def test_lookup_join_matches_plain_join_at_any_broadcast_threshold(
    skewed, broadcast_budget, how, budget
):
    df, lookup_df = skewed
    broadcast_budget(budget)
    joined = lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert ("SortMergeJoin" in get_executed_plan(joined)) == (
        budget < measure_table_size(lookup_df)[1]
    )


@pytest.mark.parametrize("budget", [4000, 0])
def test_hot_keys_are_spread_across_partitions(
    skewed, broadcast_budget, all_partitions, budget
):
    df, lookup_df = skewed
    broadcast_budget(budget)
    key_counts = df.dropna().groupBy("key").agg(count("*").alias("freq"))
    joined = lookup_join(df, lookup_df, ["key"], "left", key_counts)
    rows = joined.withColumn("partition", spark_partition_id()).collect()
    for hot_key, min_partitions in {7: 4, -1: 2, None: 4}.items():
        assert (
            len({row.partition for row in rows if row.key == hot_key}) >= min_partitions
        )


def test_salted_join_matches_keys_of_different_integer_types(skewed):
    df, lookup_df = skewed
    int_lookup_df = lookup_df.withColumn("key", col("key").cast("int"))
    assert collect_sorted_rows(
        salted_join(df, int_lookup_df, ["key"])
    ) == collect_sorted_rows(df.join(lookup_df, "key"))


def test_salted_join_uses_one_join_and_supports_unhashable_columns(skewed):
    df, lookup_df = skewed
    joined = salted_join(
        df.withColumn("tags", create_map("id", "id")), lookup_df, ["key"]
    )
    assert get_executed_plan(joined).count("Join") == 1
    assert joined.count() == df.join(lookup_df, "key").count()


def test_table_size_accounts_for_variable_length_values(spark):
    df = spark.range(10).selectExpr(
        "repeat('é', 500) AS text", "array_repeat(1D, 100) AS list"
    )
    assert measure_table_size(df)[1] > 10 * (1000 + 800)


@pytest.mark.parametrize("budget", [10**6, 0])
def test_filter_by_keys_keeps_matching_rows(spark, broadcast_budget, budget):
    broadcast_budget(budget)
    assert collect_sorted_rows(filter_by_keys(spark.range(9), spark.range(7, 20))) == [
        (7,),
        (8,),
    ]


def test_row_numbers_are_contiguous_across_partitions_and_reset_per_group(spark):
    df = spark.range(1000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 11)) AS grp", "id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered = add_row_numbers(df, ["grp", desc("id")], "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_rows = sorted(collect_sorted_rows(df), key=lambda row: (row[0], -row[1]))
    groups = [group for group, _ in sorted_rows]
    assert numbered.rdd.getNumPartitions() > 4
    assert collect_sorted_rows(numbered) == sorted(
        (*row, i) for i, row in enumerate(sorted_rows)
    )
    assert collect_sorted_rows(
        renumber_within_groups(numbered, ["grp"], "place")
    ) == sorted((*row, i - groups.index(row[0])) for i, row in enumerate(sorted_rows))


def test_running_offsets_accumulate_weights_across_partitions(spark, all_partitions):
    df = spark.range(500).selectExpr("id", "id % 7 AS weight")
    expected = [(i, sum(j % 7 for j in range(i + 1, 500))) for i in range(500)]
    offsets = add_running_offsets(df, [desc("id")], "weight", "offset")
    assert collect_sorted_rows(offsets, "id", "offset") == expected
