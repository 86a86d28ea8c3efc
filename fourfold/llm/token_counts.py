"""Linear-time WordPiece token counting without materializing the tokens (Song et al., 2021).

The vocabulary is stored as a trie. When no edge matches the next character, the longest pieces
matched so far are popped and matching resumes at a failure link. The number of popped pieces is
precomputed for every node, so each character is read once and only a running count is kept.
"""

import functools
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline

from fourfold.llm.arrays import struct_array, text_function
from fourfold.llm.documents import select_id_and_text
from fourfold.llm.piece_model import NORMAL, PieceModel
from fourfold.llm.words import split_into_chunks

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Whitespace separates words, and every punctuation mark or ASCII symbol is a separate word.
_WORD_PATTERN = regex.compile(r"[^\p{White_Space}\p{P}!-/:-@\[-`{-~]+|\P{White_Space}")
_START, _WITHIN, _NOWHERE = 0, 1, -1
_BATCH_BYTES = 16 << 20


class WordPieceCounter:
    """A token-counting automaton built from word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminals = {self._insert(_START, piece) for piece in initial_pieces}
        terminals |= {self._insert(_WITHIN, piece) for piece in continuation_pieces}
        self._failure, self._popped = [_NOWHERE] * len(self._edges), [0] * len(
            self._edges
        )

        queue = deque([_START, _WITHIN])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (_WITHIN, 1)
                    if node in terminals
                    else self._recover(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    @classmethod
    def load(cls, path: str) -> "WordPieceCounter":
        """Load a SentencePiece ``.model``, or a vocabulary file with ``##`` continuation prefixes."""
        if path.endswith(".model"):
            model = PieceModel.load(path)
            pieces = [model.texts[piece_id] for piece_id in model.ids_of(NORMAL)]
            initial_pieces = [piece[1:] for piece in pieces if piece.startswith(" ")]
            return cls(
                initial_pieces, [piece for piece in pieces if not piece.startswith(" ")]
            )
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        continuation_pieces = [piece[2:] for piece in pieces if piece.startswith("##")]
        return cls(
            [piece for piece in pieces if not piece.startswith("##")],
            continuation_pieces,
        )

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _recover(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until the character matches. Return the new node and pop count."""
        popped = 0
        while True:
            node, popped = self._failure[node], popped + self._popped[node]
            if node == _NOWHERE:
                return _NOWHERE, 0
            if character in self._edges[node]:
                return self._edges[node][character], popped

    def count_word(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching fails."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, count = _START, 0
        for character in word:
            while (child := edges[node].get(character)) is None:
                node, count = failure[node], count + popped[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node > _WITHIN:
            node, count = failure[node], count + popped[node]
        return count if node == _WITHIN else 0


def count_tokens(docs: DataFrame, counter: WordPieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row.

    Words are matched without normalization or a length limit. An unmatched word counts as one
    unknown token. Null text is treated as empty and has zero counts. Null ids and duplicate rows
    are preserved, and empty input gives empty output. Other columns are ignored. Does not shuffle.
    """

    def count_batch(count_word, texts: pa.Array) -> pa.Array:
        chunks = split_into_chunks(texts)
        counts = np.zeros((len(COUNT_COLUMNS), len(chunks.distinct)), np.int64)
        for start in range(0, len(chunks.distinct), 1 << 16):
            chunk_words = list(
                map(
                    _WORD_PATTERN.findall,
                    chunks.distinct.slice(start, 1 << 16).tolist(),
                )
            )
            piece_counts = np.array(
                [count_word(word) for words in chunk_words for word in words], np.int64
            )
            chunk_indices = (
                np.repeat(
                    np.arange(len(chunk_words)), [len(words) for words in chunk_words]
                )
                + start
            )
            for totals, increments in zip(
                counts, (1, np.maximum(piece_counts, 1), piece_counts == 0), strict=True
            ):
                np.add.at(totals, chunk_indices, np.int64(increments))
        return struct_array(
            **dict(zip(COUNT_COLUMNS, map(chunks.total, counts), strict=True))
        )

    def make_batch_counter():
        return functools.partial(
            count_batch, functools.lru_cache(1 << 18)(counter.count_word)
        )

    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = text_function(make_batch_counter, schema, _BATCH_BYTES)("text")
    return select_id_and_text(docs).select("doc_id", inline(array(counts)))
