"""Vectorized word splitting, hashing and deduplication for batches of UTF-8 text."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourfold.llm.arrays import (
    binary_array,
    unpack_binary_array,
    unpack_list_array,
    mix64,
    offsets,
    concat_ranges,
)

CACHE_BYTES = 48 << 20
_CACHE_SLOTS = 1 << 22

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# The last two bytes of each non-ASCII whitespace character, as a big-endian integer.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class Words(NamedTuple):
    """Words as byte ranges of ``data``. Text i contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded integer."""
        return _load_uint64(self.data, self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = mix64(mix64(self.heads()) + self.lengths.astype(np.uint64))
        long_word_indices = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, block_counts)
        byte_offsets = 8 * concat_ranges(1, block_counts)
        blocks = _load_uint64(
            self.data,
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        block_hashes = mix64(blocks ^ mix64(byte_offsets.astype(np.uint64)))
        hashes[long_word_indices] += np.add.reduceat(
            block_hashes, offsets(block_counts)[:-1]
        )
        return hashes


def _load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]


def find_words(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    """Find maximal runs of word bytes, as defined by the 256-entry lookup table ``is_word_byte``."""
    text_bounds, data = unpack_binary_array(texts)
    in_word = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends - starts, np.searchsorted(starts, text_bounds))


class Chunks(NamedTuple):
    """Dictionary-encoded chunks. Text i concatenates ``distinct[uses[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    uses: np.ndarray
    bounds: np.ndarray

    def total(self, counts: np.ndarray) -> np.ndarray:
        """Aggregate counts per distinct chunk into totals per text."""
        return np.diff(offsets(counts[self.uses])[self.bounds])


def find_safe_boundaries(data: np.ndarray, separator: str = " ") -> np.ndarray:
    """Return a mask of the byte offsets where ``separator`` follows a non-whitespace character.

    Common tokenizers never merge across these boundaries.
    """
    positions = (
        np.flatnonzero((data[2:] == ord(separator)) & (data[1:-1] > ord(" "))) + 2
    )
    preceding_bytes = data[positions - 2].astype(np.int32) << 8 | data[positions - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = ~np.isin(preceding_bytes, _WIDE_SPACE_ENDINGS)
    return is_boundary


def split_into_chunks(
    texts: pa.Array, find_boundaries: Callable = find_safe_boundaries
) -> Chunks:
    """Split at all safe boundaries and deduplicate, so each distinct chunk is tokenized only once."""
    text_bounds, data = unpack_binary_array(texts)
    is_boundary = find_boundaries(data)
    is_boundary[text_bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    encoded = binary_array(chunk_bounds, data).view(pa.string()).dictionary_encode()
    return Chunks(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_bounds, text_bounds),
    )


class ChunkCache:
    """A size-limited, per-task cache of token ids by chunk, backed by Arrow arrays.

    ``encode_chunks`` maps distinct chunks to lists of 32-bit ids. Each hash table slot points to the
    latest chunk with that hash, and initially to an empty sentinel chunk that never matches.
    """

    def __init__(self, encode_chunks: Callable[[pa.Array], pa.Array]):
        self._encode_chunks = encode_chunks
        self._clear()

    def _clear(self) -> None:
        self._chunks, self._ids = pa.array([""]), pa.array([[]], pa.list_(pa.int32()))
        self._places = np.zeros(_CACHE_SLOTS, np.int32)

    def encode(self, chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids of all texts."""
        if self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._clear()
        bounds, data = unpack_binary_array(chunks.distinct)
        slots = (
            Words(data, bounds[:-1], np.diff(bounds), bounds).hashes() % _CACHE_SLOTS
        )
        indices = self._places[slots]
        is_miss = np.asarray(pc.not_equal(self._chunks.take(indices), chunks.distinct))
        if len(misses := chunks.distinct.filter(is_miss)):
            indices[is_miss] = self._places[slots[is_miss]] = len(
                self._chunks
            ) + np.arange(len(misses))
            self._chunks = pa.concat_arrays([self._chunks, misses])
            self._ids = pa.concat_arrays([self._ids, self._encode_chunks(misses)])
        id_bounds, ids = unpack_list_array(self._ids.take(indices).take(chunks.uses))
        return id_bounds[chunks.bounds], ids
