"""Find all occurrences of many short patterns using a suffix array."""

import numpy as np

from fourfold.llm.arrays import concat_ranges, run_bounds


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort via a much faster plain sort. Keys need spare bits for the index."""
    index_bits = len(keys).bit_length()
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1


class SuffixArray:
    """A suffix array over small integer symbols, sorted by at least the first ``depth`` symbols.

    Each comparison covers as many symbols as can be packed into one integer along with a position.
    Symbol 0 never occurs in a pattern, so it acts as a separator between texts.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self._bits = max(1, int(symbols.max(initial=0)).bit_length())
        self._span = min(depth, (63 - len(symbols).bit_length()) // self._bits)
        level_offsets = range(0, depth, self._span)
        padded = np.pad(symbols, (0, level_offsets[-1] + self._span))
        windows = self._pack(
            np.lib.stride_tricks.sliding_window_view(padded, self._span)
        )

        self.positions = np.arange(len(symbols))
        for offset in reversed(level_offsets):
            self.positions = self.positions[
                stable_argsort(windows[offset:][self.positions])
            ]

        # A key's high bits hold the start of its common-prefix run, which keeps every level sorted.
        self._levels, run_starts = [], 0
        for offset in level_offsets:
            keys = (
                run_starts << self._span * self._bits | windows[offset:][self.positions]
            )
            self._levels.append((offset, keys))
            bounds = run_bounds(keys)
            run_starts = np.repeat(bounds[:-1], np.diff(bounds))

    def _pack(self, rows: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(rows), np.int64)
        for column in rows.T:
            packed <<= self._bits
            packed |= column
        return packed << (self._span - rows.shape[1]) * self._bits

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and position of every match. Patterns are zero-padded rows.

        Binary search finds the range of suffixes that start with each pattern.
        """
        lengths = np.count_nonzero(patterns, axis=1)
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.positions))
        for offset, keys in self._levels:
            active = np.flatnonzero((lengths > offset) & (low < high))
            min_keys = self._pack(patterns[active, offset : offset + self._span])
            min_keys |= low[active] << self._span * self._bits
            padding_bits = (
                np.maximum(offset + self._span - lengths[active], 0) * self._bits
            )
            low[active] = np.searchsorted(keys, min_keys)
            high[active] = np.searchsorted(
                keys, min_keys | (1 << padding_bits) - 1, "right"
            )
        counts = high - low
        return (
            np.repeat(np.arange(len(patterns)), counts),
            self.positions[concat_ranges(low, counts)],
        )
