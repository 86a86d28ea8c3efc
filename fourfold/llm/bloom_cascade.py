"""A Bloom filter cascade that is exact over a known universe of keys (Larisch et al., 2017).

The first level stores the member keys. The second stores the first level's false positives from the
universe, the third stores the members that are false positives of the second, and so on until none
remain. The size is linear in the number of members and logarithmic in the size of the universe.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, bit_or, lit, struct, xxhash64

from fourfold.execution import materialize_parquet
from fourfold.llm.arrays import list_array, mix64, offsets


def fingerprint(key: Column) -> Column:
    """Return the 128-bit hash that identifies a key in a cascade."""
    return struct(xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low"))


def _split_fingerprints(fingerprints: pa.StructArray) -> list[np.ndarray]:
    return [half.to_numpy().view(np.uint64) for half in fingerprints.flatten()]


def _probe_count(n_keys: int, n_negatives: int) -> int:
    """Return the number of hash probes that limits false positives to about ``n_keys / 2``."""
    return max(2, math.ceil(math.log2(2 * max(n_negatives, 1) / n_keys)))


def estimate_cascade_bytes(n_keys: int, universe_size: int) -> int:
    """Estimate an upper bound on a cascade's size in bytes, allowing for its deeper levels."""
    return math.ceil(
        n_keys * (_probe_count(max(n_keys, 1), universe_size) + 8) / math.log(2) / 8
    )


@dataclass
class _BloomLevel:
    depth: int
    probes: int
    words: np.ndarray

    def _bits(
        self, high: np.ndarray, low: np.ndarray, probe: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(high + np.uint64(self.depth << 32 | probe)) ^ low)
        return (
            hashes // np.uint64(64) % np.uint64(len(self.words)),
            np.uint64(1) << hashes % 64,
        )

    def passing(
        self, high: np.ndarray, low: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the ``indices`` whose fingerprints have all their bits set in this level."""
        for probe in range(self.probes):
            word_indices, masks = self._bits(high[indices], low[indices], probe)
            indices = indices[self.words[word_indices] & masks != 0]
        return indices

    def fill(self, keys: DataFrame) -> None:
        """Insert ``keys``. Tasks pack the bits into 64-bit words, and only those are collected."""

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = np.zeros_like(self.words)
            for batch in batches:
                for probe in range(self.probes):
                    np.bitwise_or.at(
                        words, *self._bits(*_split_fingerprints(batch["key"]), probe)
                    )
            nonzero = np.flatnonzero(words)
            yield pa.record_batch(
                {"word": nonzero, "bits": words[nonzero].view(np.int64)}
            )

        partial_words = keys.mapInArrow(set_bits, "word long, bits long")
        word_indices, bits = (
            partial_words.groupBy("word").agg(bit_or("bits")).toArrow().columns
        )
        self.words[word_indices.to_numpy()] = bits.to_numpy().view(np.uint64)


@dataclass
class BloomCascade:
    levels: list[_BloomLevel] = field(default_factory=list)

    @property
    def size_bytes(self) -> int:
        return sum(level.words.nbytes for level in self.levels)

    def contains(self, fingerprints: Column) -> Column:
        """Test each fingerprint in an array for membership. Members pass an odd number of levels.

        The result is exact only for the member and universe keys the cascade was built from.
        """

        def check_membership(lists: pa.Array) -> pa.Array:
            high, low = _split_fingerprints(pc.list_flatten(lists))
            indices = np.arange(len(high))
            is_member = np.zeros(len(high), bool)
            for level in self.levels:
                indices = level.passing(high, low, indices)
                is_member[indices] ^= True
            return list_array(
                offsets(np.asarray(pc.list_value_length(lists))), pa.array(is_member)
            )

        return arrow_udf(check_membership, "array<boolean>")(fingerprints)


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> BloomCascade:
    """Build a cascade from two DataFrames with fingerprints in a ``key`` column.

    ``members`` must be materialised and deduplicated. ``universe`` is scanned once and may contain
    duplicates; only keys that pass the first level are shuffled. ``universe_size`` may be an
    estimate.
    """
    cascade = BloomCascade()
    positives = members
    negatives = universe
    n_negatives = universe_size
    while n_keys := positives.count():
        n_probes = _probe_count(n_keys, n_negatives)
        # Enforce a minimum level size to avoid a long tail of tiny levels.
        n_words = max(128, math.ceil(n_keys * n_probes / math.log(2) / 64))
        n_probes = max(n_probes, min(16, int(n_words * 64 * math.log(2) / n_keys)))
        level = _BloomLevel(len(cascade.levels), n_probes, np.zeros(n_words, np.uint64))
        level.fill(positives)
        false_positives = negatives.filter(
            BloomCascade([level]).contains(array("key"))[0]
        )
        if not cascade.levels:
            false_positives = false_positives.distinct().join(
                members, "key", "left_anti"
            )
        cascade.levels.append(level)
        positives, negatives, n_negatives = (
            materialize_parquet(false_positives, "cascade-level"),
            positives,
            n_keys,
        )
    return cascade
