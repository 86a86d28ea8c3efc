"""A trie of weighted, globally ordered sets, with batched similarity search."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourfold.llm.arrays import offsets
from fourfold.llm.components import summarise_links

# Per-traversal limit on both the token-by-probe matrix size and the number of pairs.
_MAX_CELLS = 1 << 21


class _FlatSets:
    """The ``node``, ``size``, ``copies`` and ``path`` columns as flat NumPy arrays."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        self.nodes, self.sizes, self.copies = (
            np.asarray(rows[name]) for name in ("node", "size", "copies")
        )
        self.lengths = np.asarray(pc.list_value_length(rows["path"]))
        self.counts, self.tokens, self.weights = (
            np.asarray(pc.struct_field(pc.list_flatten(rows["path"]), name))
            for name in ("holders", "token", "weight")
        )


@dataclass
class _TreeNode:
    """A compressed trie node: the token run shared by all sets in its subtree, and pruning bounds."""

    run: np.ndarray
    ending: np.ndarray
    least_size: int
    most_left: int
    children: list = field(default_factory=list)


class PrefixTree:
    """An index of the sets in one block. A set's ``path`` lists its weighted tokens, rarest first.

    With ``only_smaller``, a probe matches only sets smaller than itself, with ties broken by node
    id. Each pair is then found in one direction only.
    """

    def __init__(self, rows: pa.Table, threshold: Fraction, only_smaller: bool):
        self._sets = sets = _FlatSets(rows)
        self._threshold = threshold
        self._only_smaller = only_smaller
        self._tokens, first_indices, inverse = np.unique(
            sets.tokens, return_index=True, return_inverse=True
        )
        self._ranks = np.argsort(np.lexsort((self._tokens, sets.counts[first_indices])))
        split_points = offsets(sets.lengths)[1:-1]
        self._root = self._grow(
            np.split(self._ranks[inverse], split_points),
            np.split(sets.weights, split_points),
        )

    def _grow(self, paths: list[np.ndarray], weights: list[np.ndarray]) -> _TreeNode:
        total_weights = np.array([path_weights.sum() for path_weights in weights])
        sorted_indices = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        roots = []
        stack = [(roots, sorted_indices, 0)]
        while stack:
            siblings, members, depth = stack.pop()
            first = paths[members[0]]
            last = paths[members[-1]]
            min_len = min(len(first), len(last))
            prefix_len = np.append(first[:min_len] != last[:min_len], True).argmax()
            subtree = _TreeNode(
                run=first[depth:prefix_len],
                ending=np.array(
                    [i for i in members if len(paths[i]) == prefix_len], int
                ),
                least_size=self._sets.sizes[members].min(),
                most_left=total_weights[members].max()
                - weights[members[0]][:prefix_len].sum(),
            )
            siblings.append(subtree)
            descendants = (i for i in members if len(paths[i]) > prefix_len)
            for _, group in itertools.groupby(
                descendants, lambda i: paths[i][prefix_len]
            ):
                stack.append((subtree.children, list(group), prefix_len))
        return roots[0]

    def links(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield summaries of the links from the probe sets in ``rows`` to the indexed sets."""
        sets = self._sets
        batch_size = max(1, _MAX_CELLS // max(len(self._tokens), len(sets.nodes)))
        for start in range(0, len(rows), batch_size):
            probes = _FlatSets(rows.slice(start, batch_size))
            if pairs := list(self._traverse(probes)):
                set_indices, probe_indices = map(
                    np.concatenate, zip(*pairs, strict=True)
                )
                nodes = np.concatenate([sets.nodes, probes.nodes])
                copies = np.concatenate([sets.copies, probes.copies])
                yield summarise_links(
                    nodes, copies, set_indices, probe_indices + len(sets.nodes)
                )

    def _is_enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        threshold = self._threshold
        return (
            overlap * (threshold.numerator + threshold.denominator)
            >= threshold.numerator * size_sum
        )

    def _traverse(self, probes: _FlatSets) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search depth-first with all probes at once. Each run's overlap is added once per subtree.
        A probe is pruned when its remaining weight, or the subtree's, is too low to meet the threshold.
        """
        num_probes = len(probes.nodes)
        token_indices = np.searchsorted(self._tokens, probes.tokens) % len(self._tokens)
        in_tree = self._tokens[token_indices] == probes.tokens
        probe_indices = np.repeat(np.arange(num_probes), probes.lengths)
        weight_matrix = np.zeros((len(self._tokens), num_probes), np.int32)
        weight_matrix[self._ranks[token_indices[in_tree]], probe_indices[in_tree]] = (
            probes.weights[in_tree]
        )
        suffix_weights = weight_matrix.sum(axis=0) - weight_matrix.cumsum(axis=0)

        stack = [(self._root, np.arange(num_probes), np.zeros(num_probes, np.int64))]
        while stack:
            subtree, active, overlap = stack.pop()
            if len(subtree.run):
                overlap = (
                    overlap
                    + weight_matrix[subtree.run].sum(axis=0, dtype=np.int32)[active]
                )
                max_overlap = overlap + np.minimum(
                    suffix_weights[subtree.run[-1], active], subtree.most_left
                )
                can_match = self._is_enough(
                    max_overlap, probes.sizes[active] + subtree.least_size
                )
                active, overlap = active[can_match], overlap[can_match]
            if len(active):
                stack.extend((child, active, overlap) for child in subtree.children)
                if len(subtree.ending):
                    yield self._confirm(subtree.ending, probes, active, overlap)

    def _confirm(
        self,
        terminal_sets: np.ndarray,
        probes: _FlatSets,
        active: np.ndarray,
        overlap: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        size = self._sets.sizes[terminal_sets, None]
        node = self._sets.nodes[terminal_sets, None]
        is_eligible = node != probes.nodes[active]
        if self._only_smaller:
            is_eligible = size < probes.sizes[active] + (node < probes.nodes[active])
        set_pos, probe_pos = np.nonzero(
            is_eligible & self._is_enough(overlap, size + probes.sizes[active])
        )
        return terminal_sets[set_pos], active[probe_pos]
