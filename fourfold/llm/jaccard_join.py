"""Exact Jaccard self-join on word n-grams using prefix trees, and near-duplicate document removal.

1. Collapse identical sets into one node. Prune sets with too many unique shingles to match any
   other set, which eliminates most of a corpus.
2. Merge shingles that occur in exactly the same sets into one weighted token. Each remaining set is
   then a short path of tokens in a global order, rarest first.
3. Partition the sets into bounded-size blocks, colocating similar ones. Each block is a prefix tree.
4. For each set, probe the trees of the blocks that share one of its prefix tokens.

A large cluster of near-duplicates spans many blocks and tasks. Its pairs are never materialized.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    sort_array,
    struct,
    xxhash64,
)

from fourfold.execution import materialize_parquet
from fourfold.llm.arrays import list_array, text_function
from fourfold.llm.components import assign_components
from fourfold.llm.documents import pack_rows_with_key, row_key
from fourfold.llm.shingles import profile_shingle_sets, hash_shingle_sets
from fourfold.llm.tree_search import (
    find_all_links,
    meets_threshold,
    find_spanning_links,
)
from fourfold.operators.lookup import compute_salt_counts, lookup_join, salted_join
from fourfold.operators.numbering import add_running_offsets

BLOCK_SHINGLES = 1 << 18


def group_by_jaccard(
    docs: DataFrame,
    ngram_size: int = 5,
    threshold: float = 0.75,
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose sets of ``ngram_size``-word shingles meet a Jaccard ``threshold``.

    Returns, for each input row, ``doc_id``, ``row_key``, ``n_shingles``, ``n_copies`` (number of
    other rows with the same set), ``component_id`` (minimum id in the connected component) and
    ``kept`` (true for the row with that id). ``count_links`` adds ``n_links``, the number of
    directly linked rows. The components are the same either way, but counting takes time quadratic
    in the size of a near-duplicate cluster.

    Null or blank text has no shingles and is never linked. Duplicate rows are linked and each
    produce an output row. ``component_id`` is null only if all ids in the component are null; ties
    between different texts with the same id are broken by hash. Empty input returns no rows. Other
    columns are ignored. Shingles are compared by 64-bit hashes.
    """
    if not (ngram_size > 0 and 0 < threshold <= 1):
        raise ValueError("The width must be positive and the threshold in (0, 1].")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    profiles = materialize_parquet(
        profile_shingle_sets(docs, ngram_size), "set-profiles"
    )
    sets = profiles.filter("size > 0").groupBy("set_id", "size", "anchor")
    sets = sets.agg(
        F.min(struct(isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias(
            "first"
        ),
        count("*").alias("copies"),
        F.min("shared").alias("shared"),
    )
    candidates = sets.filter(meets_threshold("shared", min_jaccard)).drop("shared")
    # A node's id is the cumulative shingle count before it, so the id also determines its block.
    nodes = add_running_offsets(
        candidates, ["anchor", "size", "set_id"], "size", "node"
    )
    nodes = materialize_parquet(
        nodes.withColumn("block", expr(f"node div {block_shingles}")), "set-nodes"
    )

    paths = materialize_parquet(
        _build_token_paths(docs, nodes, ngram_size, min_jaccard), "set-paths"
    )
    summaries = (find_all_links if count_links else find_spanning_links)(
        paths, min_jaccard
    )
    components = assign_components(
        nodes.select("node", "set_id", "first", "copies"), summaries
    )
    joined = salted_join(profiles, components.drop("node", "first"), ["set_id"], "left")
    return joined.selectExpr(
        "doc_id",
        "row_key",
        "size AS n_shingles",
        "coalesce(copies - 1, 0) AS n_copies",
        *["coalesce(links + copies - 1, 0) AS n_links"] * count_links,
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(leader.row_key = row_key, true) AS kept",
    )


def _build_token_paths(
    docs: DataFrame, nodes: DataFrame, ngram_size: int, threshold: Fraction
) -> DataFrame:
    """Return the nodes that can still meet the threshold, each with its token ``path``.

    Each path entry has the ``token``, the number of nodes containing it (``holders``), its
    ``weight`` in shingles and the suffix weight from that entry onward (``left``). Shingles unique
    to a node sort first and are omitted.
    """

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        bounds, shingles = hash_shingle_sets(texts, ngram_size)
        return list_array(bounds, shingles.view(np.int64))

    node_keys = nodes.select("first.row_key", "node", "block")
    texts = lookup_join(
        docs.select(row_key(), "text"), node_keys, ["row_key"], reread=True
    )
    # Colocate similar sets so that their shingles are partially aggregated before the shuffle.
    texts = texts.drop("row_key").dropDuplicates(["node"]).repartition("block")
    shingles = text_function(lambda: compute_shingle_sets, "array<long>")("text")
    postings = texts.select("node", explode(shingles).alias("shingle"))

    tokens = postings.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("node")).alias("token")
    )
    tokens = materialize_parquet(tokens.filter("holders > 1"), "shingle-tokens")
    salts = compute_salt_counts(tokens, [["shingle"]], "holders")[0]
    node_tokens = salted_join(postings, tokens, ["shingle"], salts=salts)
    weighted = node_tokens.groupBy("node", "holders", "token").agg(
        count("*").alias("weight")
    )

    suffix_window = Window.partitionBy("node").orderBy(desc("holders"), desc("token"))
    path_entry = struct("holders", "token", "weight", "left")
    paths = (
        weighted.withColumn("left", F.sum("weight").over(suffix_window))
        .groupBy("node")
        .agg(
            sort_array(collect_list(path_entry)).alias("path"),
            F.sum("weight").alias("shared"),
        )
    )
    with_sizes = paths.join(nodes.select("node", "block", "size", "copies"), "node")
    return with_sizes.filter(meets_threshold("shared", threshold)).drop("shared")


def drop_near_duplicates(
    docs: DataFrame, ngram_size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate ``docs`` to one row per near-duplicate cluster, preserving all columns."""
    duplicates = group_by_jaccard(docs, ngram_size, threshold).filter(
        "NOT kept OR n_copies > 0"
    )
    keep_flags = (
        duplicates.groupBy("row_key", "kept").count().filter("NOT kept OR count > 1")
    )
    keep_flags = materialize_parquet(keep_flags, "copies")
    key_freqs = keep_flags.withColumnRenamed("count", "freq")
    joined = lookup_join(
        pack_rows_with_key(docs),
        keep_flags.drop("count"),
        ["row_key"],
        "left",
        key_freqs,
    )
    deduplicated = joined.filter(isnull("kept"))
    if not keep_flags.filter("kept").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter("kept").dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")
