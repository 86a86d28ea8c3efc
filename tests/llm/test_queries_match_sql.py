import pytest

from fourfold.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "benchmark_overlap", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    result = getattr(queries, name)(spark, medium_tables)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), medium_tables)
