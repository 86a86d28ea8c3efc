"""Compute connected components from links without enumerating all pairs in a component.

Each task emits a summary of the links it finds: the link count and smallest reachable node for
every node. The summaries of all tasks are then merged by pointer jumping.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least, lit

from fourfold.execution import materialize_parquet
from fourfold.operators.lookup import compute_salt_counts, salted_join

LINK_SUMMARY_SCHEMA = "node long, root long, links long"
_BATCHES_PER_CONTRACTION = 100


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def summarise_links(
    nodes: np.ndarray, row_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarise links between ``nodes[left]`` and ``nodes[right]`` as a root and count per node.

    Each node represents ``row_counts`` identical rows, and links to it are weighted by that count.
    """
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    degrees = np.zeros(len(node_ids), np.int64)
    np.add.at(degrees, inverse[left], row_counts[right])
    np.add.at(degrees, inverse[right], row_counts[left])
    roots = node_ids[
        _find_component_roots(len(node_ids), inverse[left], inverse[right])
    ]
    return pa.record_batch({"node": node_ids, "root": roots, "links": degrees}).filter(
        degrees > 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest, given edges from ``node`` to a smaller ``root``.

    The smallest node of a component has no output row. In each iteration, a node takes its smallest
    neighbour as parent and jumps to its grandparent, while its other edges move to the parents of
    both endpoints (Liu and Tarjan, 2019). The edge count never grows, and few iterations are needed.
    """
    edges = _contract_edges(edges.select("node", "root", lit(True).alias("moved")))
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        root_parents = parents.selectExpr("node AS root", "parent AS above")
        node_salts, root_salts = compute_salt_counts(edges, [["node"], ["root"]])
        joined = salted_join(edges, parents, ["node"], salts=node_salts)
        joined = salted_join(joined, root_parents, ["root"], "left", root_salts)
        src = expr("if(root = parent, node, parent)")
        dst = coalesce("above", "root")
        next_edges = joined.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("root"),
            expr("root <> parent OR above IS NOT NULL").alias("moved"),
        )
        edges = _contract_edges(next_edges)
    return edges.drop("moved")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, contract each bounded chunk into star graphs, and materialise them."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_PER_CONTRACTION):
            node, root, moved = map(np.asarray, pa.Table.from_batches(chunk).columns)
            nodes, endpoints = np.unique([node, root], return_inverse=True)
            roots = nodes[_find_component_roots(len(nodes), *endpoints)]
            star_edges = {
                "node": nodes,
                "root": roots,
                "moved": np.full(len(nodes), moved.any()),
            }
            yield pa.record_batch(star_edges).filter(roots < nodes)

    deduped = (
        edges.filter("root < node")
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
    return materialize_parquet(
        deduped.mapInArrow(contract, "node long, root long, moved boolean"), "edges"
    )


def assign_components(nodes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add each node's link count (``links``) and component representative (``leader``).

    ``nodes`` must be materialised, with the columns ``node`` and ``first`` (of any orderable type).
    The leader is the minimum ``first`` in the component.
    """
    summaries = materialize_parquet(summaries, "link-summaries")
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.join(degrees, "node", "left").join(
        connected_components(summaries), "node", "left"
    )
    filled_cols = {"root": coalesce("root", "node"), "links": coalesce("links", lit(0))}
    members = materialize_parquet(joined.withColumns(filled_cols), "members")
    leaders = members.groupBy("root").agg(F.min("first").alias("leader"))
    return salted_join(members, leaders, ["root"]).drop("root")
