"""Candidate block selection and prefix tree search for set similarity joins.

``paths`` has one row per set, with ``node``, ``block``, ``size``, ``copies`` and ``path``. Each path
step has a ``token`` and the remaining weight ``left``. For a pair linked at threshold t, at least a
fraction t of the larger set's shingles remains at their first common token, and 2t / (1 + t) of the
smaller set's. The tokens up to those positions form a set's long and short prefix, respectively.
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    struct,
)

from fourfold.execution import materialize_parquet
from fourfold.llm.arrays import with_memory_release, iter_sorted_groups
from fourfold.llm.components import LINK_SUMMARY_SCHEMA, connected_components
from fourfold.llm.prefix_tree import PrefixTree
from fourfold.operators.lookup import (
    compute_salt_counts,
    salted_join,
    get_shuffle_partitions,
)

_PAGE_BLOCKS = 64


def meets_threshold(
    shingle_count: str, threshold: Fraction, size: str = "size"
) -> Column:
    """Check ``shingle_count >= threshold * size``, using integer arithmetic to avoid rounding."""
    return col(shingle_count) * threshold.denominator >= col(size) * threshold.numerator


def find_all_links(paths: DataFrame, threshold: Fraction) -> DataFrame:
    """Summarize every link exactly once. Each set probes all trees that may hold a smaller match.

    Work on a near-duplicate cluster is spread over many tasks, but is quadratic in the cluster size.
    """
    prefixes = _explode_prefixes(paths, threshold)
    candidates = _find_candidate_blocks(
        prefixes, prefixes.filter("is_short"), ["token"], threshold
    )
    return _search(
        paths, candidates.filter("least_size <= size"), threshold, only_smaller=True
    )


def find_spanning_links(paths: DataFrame, threshold: Fraction) -> DataFrame:
    """Summarize links spanning the components of ``find_all_links``, with work linear in cluster size.

    First, each set probes its own tree, and for each token one representative per block probes the
    first block containing that token. This connects most of a cluster. Any link between two
    components then has an endpoint outside the largest component of its first token, so only those
    sets need a second pass.
    """
    prefixes = _explode_prefixes(paths, threshold)
    representative = max_by("node", struct(col("left") / col("size"), "node")).alias(
        "node"
    )
    representatives = prefixes.groupBy("token", "block").agg(
        representative, count("*").alias("freq")
    )
    hubs = representatives.groupBy("token").agg(
        F.min("block").alias("block"), F.sum("freq").alias("freq")
    )
    hubs = materialize_parquet(hubs, "token-hubs")
    salts = compute_salt_counts(hubs, [["token"]], "freq")[0]
    hub_probes = salted_join(
        representatives.select("token", "node"), hubs, ["token"], salts=salts
    )
    initial_probes = paths.select("node", "block").union(
        hub_probes.select("node", "block")
    )
    components = connected_components(_search(paths, initial_probes, threshold))

    with_roots = prefixes.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_counts = with_roots.groupBy("token", "root").count()
    largest_components = component_counts.groupBy("token").agg(
        max_by("root", struct("count", "root")).alias("most")
    )
    remaining = salted_join(
        with_roots, largest_components, ["token"], salts=salts
    ).filter("root <> most")
    # A short prefix can match any prefix, but a long prefix can only match a short one.
    match_flags = explode(array_distinct(array(lit(True), ~col("is_short"))))
    indexed_prefixes = prefixes.withColumn("is_short", match_flags)
    candidates = _find_candidate_blocks(
        materialize_parquet(remaining, "outsiders"),
        indexed_prefixes,
        ["token", "is_short"],
        threshold,
    )
    return components.withColumn("links", lit(1)).unionByName(
        _search(paths, candidates, threshold)
    )


def _explode_prefixes(paths: DataFrame, threshold: Fraction) -> DataFrame:
    steps = paths.select("node", "block", "size", inline("path")).filter(
        meets_threshold("left", threshold)
    )
    return steps.withColumn(
        "is_short", meets_threshold("left", 2 * threshold / (1 + threshold))
    )


def _find_candidate_blocks(
    probes: DataFrame, indexed_prefixes: DataFrame, keys: list[str], threshold: Fraction
) -> DataFrame:
    """Find the blocks that share a join key with each probe set and pass the size filter.

    An inverted index stores each key's blocks as a bitmap, one page per row. A set's bitmaps are
    merged before being exploded, because near duplicates share many keys and would otherwise
    produce a row for every key and block.
    """
    min_size = F.min("least_size").alias("least_size")
    inverted_index = indexed_prefixes.groupBy(
        *keys, expr(f"block DIV {_PAGE_BLOCKS} AS page")
    ).agg(
        expr(f"bit_or(shiftleft(1L, int(block % {_PAGE_BLOCKS}))) AS blocks"),
        F.min("size").alias("least_size"),
        F.max("size").alias("most_size"),
    )
    return (
        salted_join(probes.select(*keys, "node", "size"), inverted_index, keys)
        .filter(
            meets_threshold("most_size", threshold)
            & meets_threshold("size", threshold, "least_size")
        )
        .groupBy("node", "size", "page")
        .agg(bit_or("blocks").alias("blocks"), min_size)
        .selectExpr("*", f"explode(sequence(0, {_PAGE_BLOCKS - 1})) AS bit")
        .filter("bit_get(blocks, bit) = 1")
        .selectExpr(
            "node", "size", "least_size", f"page * {_PAGE_BLOCKS} + bit AS block"
        )
    )


def _search(
    paths: DataFrame, visits: DataFrame, threshold: Fraction, only_smaller: bool = False
) -> DataFrame:
    """Build each block's tree and probe it with the (``node``, ``block``) pairs in ``visits``."""

    @with_memory_release
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_sorted_groups(batches, "block"):
            sides = iter_sorted_groups(block, "visits")
            tree = None
            build_side = pa.Table.from_batches(next(sides))
            for probes in itertools.chain.from_iterable(sides):
                tree = tree or PrefixTree(build_side, threshold, only_smaller)
                yield from tree.links(probes)

    probe_side = (
        visits.select("node", "block").distinct().join(paths.drop("block"), "node")
    )
    combined = paths.withColumn("visits", lit(0)).unionByName(
        probe_side.withColumn("visits", lit(1))
    )
    # Probe rows are small but expensive to process, so AQE must not coalesce these partitions.
    n_partitions = get_shuffle_partitions(paths)
    partitioned = combined.repartitionById(
        n_partitions, (col("block") % n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("block", "visits").mapInArrow(
        search_partition, LINK_SUMMARY_SCHEMA
    )
