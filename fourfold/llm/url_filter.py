"""URL filtering with host and path allowlists and blocklists, without joining pages to rules.

Each URL expands to a few candidate keys: every host suffix paired with every path prefix, limited
to the lengths used by the rules. A Bloom cascade built over all keys in the corpus provides an
exact membership test.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
)

from fourfold.execution import materialize_parquet
from fourfold.llm.bloom_cascade import (
    build_cascade,
    estimate_cascade_bytes,
    fingerprint,
)
from fourfold.operators.lookup import get_broadcast_threshold

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MIN_CASCADE_BYTES = 1 << 10


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rule(host: Column, path: Column, verdict: Column) -> Column:
    """Build a rule struct that sorts by precedence, so the greatest value takes priority."""
    text = concat(host, path)
    return struct(
        F.length(text).alias("length"),
        F.length(host).alias("host_length"),
        verdict.alias("verdict"),
        text.alias("text"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest matching rule wins; ties
    go to the longer host, then to block. If none matches, ``rule`` is null and ``default`` applies.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Rules without
    a host or a valid verdict are ignored, and a null path is treated as empty. Null ids and
    duplicate rows are preserved, and either table may be empty. Other columns are ignored.

    If the cascade would exceed the broadcast threshold, rules are sharded and applied sequentially.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    rule_keys = valid_rules.select(
        fingerprint(_rule(host, path, col("verdict"))).alias("key"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    rule_keys = materialize_parquet(rule_keys.distinct(), "url-rules")
    n_rules, label_counts, path_lengths = rule_keys.agg(
        count("*"), collect_set("labels"), collect_set("path_length")
    ).first()

    url = coalesce("url", lit(""))
    results = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        lit(None).alias("best"),
    )
    candidates = _candidate_rules(sorted(label_counts), sorted(path_lengths))
    keys = transform("options", fingerprint)
    universe = results.withColumn("options", candidates).select(
        explode(keys).alias("key")
    )
    universe_size = (
        pages.count() * len(label_counts) * len(path_lengths) * len(VERDICTS)
    )
    max_cascade_bytes = max(
        get_broadcast_threshold(pages.sparkSession), _MIN_CASCADE_BYTES
    )
    n_shards = 1
    while (
        estimate_cascade_bytes(math.ceil(n_rules / n_shards), universe_size)
        > max_cascade_bytes
    ):
        n_shards *= 2

    for shard in range(n_shards):
        shard_keys = rule_keys.filter(pmod("key.high", lit(n_shards)) == shard).select(
            "key"
        )
        cascade = build_cascade(shard_keys, universe, universe_size)
        results = materialize_parquet(results, "url-verdicts") if shard else results
        probed = results.withColumn("options", candidates).withColumn(
            "fits", cascade.contains(keys)
        )
        matching_rules = F.filter("options", lambda _, i: col("fits")[i])
        best_rule = greatest("best", array_max(matching_rules))
        results = probed.select("page_id", "host", "path", best_rule.alias("best"))
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return results.select(
        "page_id", "host", "path", col("best.text").alias("rule"), verdict
    )


def _candidate_rules(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Generate all rules of the given lengths that would match the row's ``host`` and ``path``."""

    def filter_lengths(lengths: list[int], max_length: Column) -> Column:
        return F.filter(
            lit(lengths).cast("array<int>"), lambda length: length <= max_length
        )

    def build_rules(n_labels: Column, length: Column) -> Column:
        host = array_join(F.slice(split("host", r"\."), -n_labels, n_labels), ".")
        return array(
            *(_rule(host, left("path", length), lit(verdict)) for verdict in VERDICTS)
        )

    def build_host_rules(n_labels: Column) -> Column:
        lengths = filter_lengths(path_lengths, F.length("path"))
        return flatten(transform(lengths, lambda length: build_rules(n_labels, length)))

    return flatten(
        transform(
            filter_lengths(label_counts, size(split("host", r"\."))), build_host_rules
        )
    )
