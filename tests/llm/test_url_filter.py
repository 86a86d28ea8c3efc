import random
import re

import pytest
from pyspark.sql.functions import array, col

from fourfold.execution import create_small_df
from fourfold.llm.bloom_cascade import (
    build_cascade,
    estimate_cascade_bytes,
    fingerprint,
)
from fourfold.llm.queries import URL_RULES
from fourfold.llm.url_filter import apply_url_rules
from tests.llm.support import sort_nulls_first, with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows


def judge(spark, pages, rules):
    pages = with_conflicting_columns(
        create_small_df(spark, list(pages), "page_id long, url string")
    )
    return apply_url_rules(
        pages, create_small_df(spark, rules, "verdict string, host string, path string")
    )


def brute_force(url: str | None, rules) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for verdict, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_multilevel_cascade_is_exact_and_within_size_estimate(spark):
    universe_df = spark.range(300_000).select("id", fingerprint(col("id")).alias("key"))
    cascade = build_cascade(
        universe_df.filter("id % 20 = 0").drop("id"), universe_df.drop("id"), 300_000
    )
    assert len(cascade.levels) > 2 and cascade.size_bytes <= estimate_cascade_bytes(
        15_000, 300_000
    )
    is_member = cascade.contains(array("key"))[0]
    assert universe_df.filter(is_member != (col("id") % 20 == 0)).count() == 0


def test_edge_case_urls_match_brute_force_without_join_or_shuffle(spark):
    urls = [
        *(
            None,
            "",
            "net/",
            "://",
            "http://net",
            "http://NET/",
            "http://a.net?x=/",
            "x://anet/",
        ),
        *(
            "ftp://WWW.Example.NET/en/1?a#b",
            "http://example.net/EN/",
            "http://example.net:80/en/",
        ),
        *(
            "http://É.example.com/de/#x",
            "http://example.com/de",
            "http://a.org/fr/\n://b.net/",
        ),
        f"http://{'a.' * 50_000}example.net/en/{'b' * 100_000}",
    ]
    pages = [*enumerate(urls), (5, urls[5]), (None, urls[8])]
    verdicts_df = judge(
        spark, pages, [*URL_RULES, ("block", None, "/"), (None, "org", "/"), *URL_RULES]
    )
    assert collect_sorted_rows(verdicts_df) == sort_nulls_first(
        (page_id, *brute_force(url, URL_RULES)) for page_id, url in pages
    )
    assert not re.search("Join|Exchange", get_executed_plan(verdicts_df))


@pytest.mark.parametrize("budget", [10**6, 0])
def test_overlapping_rules_match_brute_force_with_single_or_sharded_cascade(
    spark, broadcast_budget, budget
):
    broadcast_budget(budget)
    rng = random.Random(7)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, 4)))
        return host, f"/{rng.randint(10, 99)}"[: rng.randint(0, 3)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(500)
    ]
    pages = [
        (page_id, "http://{}{}".format(*generate_host_and_path()))
        for page_id in range(3000)
    ]
    expected = [(page_id, *brute_force(url, rules)) for page_id, url in pages]
    assert collect_sorted_rows(judge(spark, pages, rules)) == expected


def test_handles_empty_pages_or_rules(spark):
    assert judge(spark, [], URL_RULES).collect() == []
    assert collect_sorted_rows(judge(spark, [(1, "http://a.net/")], [])) == [
        (1, "a.net", "/", None, "allow")
    ]
