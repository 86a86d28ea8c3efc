"""Path selection over the tokenization lattice of all piece occurrences.

Edges are sorted by end position and relaxed in that order, vectorized across all independent
segments of the text. A rule selects one incoming edge per position, given the earlier choices: the
highest total score for a unigram model, or for a BPE model the only piece that would remain
unmerged next to its predecessor.
"""

import functools
import itertools
from collections.abc import Callable

import numpy as np

from fourfold.llm.arrays import mix64, offsets, run_bounds
from fourfold.llm.suffix_array import stable_argsort

# Piece 0 is any unknown character. It never merges, so it is also the start-of-segment sentinel.
UNKNOWN_PIECE = 0
_UNKNOWN_PENALTY = 10
_MEMO_SLOTS = 1 << 21
_CHOICE_CACHE_SIZE = 1 << 14

RelaxationRule = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def relax_lattice(
    size: int,
    starts: np.ndarray,
    pieces: np.ndarray,
    lengths: np.ndarray,
    rule: RelaxationRule,
) -> np.ndarray:
    """Return the piece on the selected path that ends at each of ``size`` positions, or -1 if none.

    ``rule(ends, pieces, states)`` receives edges sorted by end, each with the state of the position
    preceding it. It returns the indices of the selected edges and their resulting states.
    """
    ends = starts + lengths[pieces] - 1
    open_edges = offsets(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    segment_bounds = np.flatnonzero(open_edges == 0)
    depths = np.arange(size) - np.repeat(segment_bounds[:-1], np.diff(segment_bounds))
    depth_order = stable_argsort(depths)
    ranks = np.empty(size, np.int64)
    ranks[depth_order] = np.arange(size)
    edges = ranks[ends] << 32 | pieces
    edges.sort()
    depth_bounds = run_bounds(depths[depth_order])
    edge_bounds = np.searchsorted(edges, depth_bounds << 32)
    # Beyond this depth only one segment remains, and no remaining edge begins at its start.
    tail_depth = max(np.count_nonzero(np.diff(depth_bounds) > 1), lengths.max())

    best_pieces = np.full(size, -1)
    states = np.zeros(size)
    for depth, (low, high) in enumerate(
        itertools.pairwise(edge_bounds[: tail_depth + 1])
    ):
        pos = depth_order[edges[low:high] >> 32]
        piece = edges[low:high] & 0xFFFFFFFF
        length = lengths[piece]
        selected, new_states = rule(
            pos, piece, np.where(length > depth, 0, states[pos - length])
        )
        best_pieces[pos[selected]], states[pos[selected]] = piece[selected], new_states
    if tail_depth < len(depth_bounds) - 1:
        _relax_single_segment(
            int(depth_order[depth_bounds[tail_depth]]),
            edges,
            edge_bounds[tail_depth:],
            lengths,
            rule,
            best_pieces,
            states,
        )

    path = np.full(size, -1)
    pos = segment_bounds[1:] - 1
    pos = pos[best_pieces[pos] >= 0]
    while len(pos):
        path[pos] = best_pieces[pos]
        length = lengths[best_pieces[pos]]
        pos = (pos - length)[length <= depths[pos]]
    return path


def _relax_single_segment(
    start: int,
    edges: np.ndarray,
    edge_bounds: np.ndarray,
    lengths: np.ndarray,
    rule: RelaxationRule,
    best_pieces: np.ndarray,
    states: np.ndarray,
) -> None:
    """Fill in ``best_pieces`` for the tail of a segment, given one range of edges per position.

    Very long segments, such as horizontal rules or gene sequences, are mostly repetitive, so the
    rule's result is memoized for each combination of edges and states.
    """

    @functools.lru_cache(_CHOICE_CACHE_SIZE)
    def select_piece(
        pieces: tuple[int, ...], prev_states: tuple[float, ...]
    ) -> tuple[int, float]:
        candidates = np.array(pieces, np.int64)
        selected, new_states = rule(
            np.zeros_like(candidates), candidates, np.array(prev_states, np.float64)
        )
        return (
            (pieces[selected[0]], float(new_states[0])) if len(selected) else (-1, 0.0)
        )

    piece_lengths = lengths.tolist()
    all_pieces = memoryview(edges.astype(np.uint32))
    best_pieces_view = memoryview(best_pieces)
    states_view = memoryview(states)
    for pos, (low, high) in enumerate(
        itertools.pairwise(memoryview(edge_bounds)), start
    ):
        pieces = tuple(all_pieces[low:high])
        prev_states = tuple(
            [states_view[pos - piece_lengths[piece]] for piece in pieces]
        )
        best_pieces_view[pos], states_view[pos] = select_piece(pieces, prev_states)


class ViterbiRule:
    """Viterbi relaxation rule. A position's state is its best score; ties go to the lower piece id."""

    def __init__(self, scores: np.ndarray):
        self._scores = scores.copy()
        self._scores[UNKNOWN_PIECE] = scores[1:].min() - _UNKNOWN_PENALTY
        self.usable = np.arange(len(scores)) != UNKNOWN_PIECE

    def __call__(self, ends: np.ndarray, pieces: np.ndarray, states: np.ndarray):
        path_scores = states + self._scores[pieces]
        selected = np.lexsort((-path_scores, ends))[run_bounds(ends)[:-1]]
        return selected, path_scores[selected]


class BpeMergeRule:
    """BPE relaxation rule. A position's state is the piece that ends there.

    A sequence of pieces is the BPE encoding if and only if no merge would cross a piece boundary.
    So one incoming edge per position is compatible with its predecessor, which is checked pairwise.
    """

    def __init__(self, texts: list[str], scores: np.ndarray):
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(texts)
            if piece_id != UNKNOWN_PIECE
        }
        merges = sorted(
            (vocab[text[:split]] << 31 | vocab[text[split:]], scores[piece_id])
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        )
        self._pairs = np.array([*(pair for pair, _ in merges), 1 << 62])
        self._pair_scores = np.array([*(score for _, score in merges), -np.inf])

        # Merge history per piece: its first and last parts at each step, and the next merge's score.
        shape = len(texts), max(map(len, texts))
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._next = np.full(shape, -np.inf, np.float32)
        self.usable = np.zeros(len(texts), bool)
        score_by_text = {
            text: float(scores[piece_id]) for text, piece_id in vocab.items()
        }
        for text, piece_id in vocab.items():
            parts = list(text)
            for step in range(len(text)):
                self._first[piece_id, step], self._last[piece_id, step] = (
                    vocab[parts[0]],
                    vocab[parts[-1]],
                )
                merge_scores = [
                    score_by_text.get(a + b, -np.inf)
                    for a, b in itertools.pairwise(parts)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._next[piece_id, step], pos = best_score, merge_scores.index(
                    best_score
                )
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self.usable[piece_id] = len(parts) == 1
        self._memo = None

    def __call__(self, ends: np.ndarray, pieces: np.ndarray, states: np.ndarray):
        if self._memo is None:
            self._memo = np.full(_MEMO_SLOTS, -1)
        pairs = states.astype(np.int64) << 31 | pieces
        slots = mix64(pairs.view(np.uint64)).view(np.int64) & _MEMO_SLOTS - 1
        entries = self._memo[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pairs)):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._stay_apart(
                new_pairs >> 31, new_pairs & (1 << 31) - 1
            )
            entries[cache_misses] = self._memo[slots[cache_misses]] = new_entries[
                inverse
            ]
        selected = np.flatnonzero(entries & 1)
        return selected, pieces[selected]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs with no merge across their boundary, found by replaying
        the merges of both pieces in score order, leftmost first on ties.
        """
        is_compatible = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left_step = np.zeros_like(rows)
        right_step = np.zeros_like(rows)
        while len(rows):
            left_index = (left[rows], left_step)
            right_index = (right[rows], right_step)
            boundary_pair = (
                self._last[left_index].astype(np.int64) << 31 | self._first[right_index]
            )
            pos = np.searchsorted(self._pairs, boundary_pair)
            boundary_score = np.where(
                self._pairs[pos] == boundary_pair, self._pair_scores[pos], -np.inf
            )
            left_score = self._next[left_index]
            right_score = self._next[right_index]
            is_compatible[rows] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            is_active = is_compatible[rows] & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = (left_step + (left_score >= right_score))[is_active]
            right_step = (right_step + (left_score < right_score))[is_active]
            rows = rows[is_active]
        return is_compatible
