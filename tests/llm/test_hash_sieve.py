import pytest
from pyspark.sql.functions import xxhash64

from fourfold.llm.hash_sieve import bloom_prefilter
from tests.support import get_executed_plan


@pytest.fixture
def rows(spark):
    return spark.range(50_000).withColumn("key", xxhash64("id"))


@pytest.mark.parametrize(
    ("budget", "most_others"), [(10**8, 1350), (20_000, 6000), (0, 45_000)]
)
def test_no_false_negatives_at_any_broadcast_threshold(
    rows, broadcast_budget, budget, most_others
):
    broadcast_budget(budget)
    candidates = bloom_prefilter(rows, rows.filter("id < 5000").select("key"), "key")
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert candidates.columns == rows.columns
    assert true_positives == 5000 and most_others / 3 < false_positives <= most_others


def test_only_bloom_filter_is_shuffled(rows, broadcast_budget):
    broadcast_budget(10**8)
    plan = get_executed_plan(
        bloom_prefilter(rows, rows.filter("id < 100").select("key"), "key")
    )
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_empty_bloom_filter_rejects_all_rows(rows):
    assert bloom_prefilter(rows, rows.limit(0), "key").count() == 0
