"""Build shingle (word n-gram) sets and count the shingles each document shares with others.

Counting shingles is the only step that shuffles corpus-sized data, so postings are packed: each
document batch emits one row per bucket, at six bytes per shingle. Bucket size is fixed, so rows get
shorter as the corpus grows, down to one shingle per row at several terabytes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from fourfold.llm.arrays import (
    binary_array,
    unpack_binary_array,
    with_memory_release,
    list_array,
    mix64,
    offsets,
    concat_ranges,
    run_bounds,
    struct_array,
    slice_texts,
)
from fourfold.llm.documents import select_id_and_text, row_key
from fourfold.llm.words import find_words
from fourfold.operators.lookup import get_shuffle_partitions

# Bytes of input text per bucket. A task counts the shingles of one bucket at a time.
BUCKET_TEXT_BYTES = 8 << 20

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
# A slot is a document's index in its batch. This sentinel represents multiple documents in a batch.
_SEVERAL = 0xFFFF
_ROSTER = (
    "roster array<struct<doc_id: long, row_key: string, set_id: binary, size: long, "
    "anchor: long, shared: long>>"
)


def hash_shingle_sets(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, distinct 64-bit hashes of each text's shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``ngram_size``
    words produces one shingle, or none if it has no words.
    """
    words = find_words(pc.ascii_lower(texts), _IS_WORD_BYTE)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    sizes = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    starts = concat_ranges(words.bounds[:-1], sizes)
    doc_lengths = np.repeat(word_counts, sizes)
    shingles = np.ones(len(starts), np.uint64)
    for i in range(ngram_size):
        combined = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes.take(
            starts + i, mode="clip"
        )
        np.copyto(shingles, combined, where=doc_lengths > i)
    shingles, bounds = mix64(shingles), offsets(sizes)
    for doc_shingles in np.split(shingles, bounds[1:-1]):
        doc_shingles.sort()
    keep_mask = np.zeros(len(shingles) + 1, bool)
    keep_mask[run_bounds(shingles)] = keep_mask[bounds] = True
    return offsets(keep_mask)[bounds], shingles[keep_mask[:-1]]


def profile_shingle_sets(docs: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and shingle set statistics for each row.

    ``set_id`` is a 128-bit digest of the set, ``size`` its cardinality and ``anchor`` its minimum
    hash, which similar sets usually share. ``shared`` is an upper bound on the number of its
    shingles found in other rows; it overcounts only on rare collisions of truncated hashes.
    """
    texts = select_id_and_text(docs).select("doc_id", row_key(), "text")
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0]
    num_buckets = math.ceil((text_bytes or 1) / BUCKET_TEXT_BYTES)

    @with_memory_release
    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        )
        for batch_id, rows in enumerate(slices, TaskContext.get().partitionId() << 32):
            yield _build_postings(rows, batch_id, ngram_size, num_buckets)

    # Sort so that batches and slots are deterministic across task retries.
    postings = texts.sortWithinPartitions("row_key").mapInArrow(
        emit_postings, f"bucket int, batch long, keys binary, slots binary, {_ROSTER}"
    )
    by_bucket = postings.repartitionById(
        get_shuffle_partitions(docs), "bucket"
    ).groupBy("bucket")
    shared_slots = by_bucket.applyInArrow(
        _find_shared_slots, f"batch long, slots binary, {_ROSTER}"
    )
    profile_schema = postings.schema["roster"].dataType.elementType
    return shared_slots.groupBy("batch").applyInArrow(
        _aggregate_shared_slots, profile_schema
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once. The input must be sorted."""
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


def _build_postings(
    rows: pa.RecordBatch, batch: int, ngram_size: int, num_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's shingles into one row per non-empty bucket.

    One row also holds the document profiles (``roster``). A shingle repeated within the batch is
    already known to be shared, so it is emitted once without its document slots. This prevents
    boilerplate from causing bucket skew.
    """
    bounds, shingles = hash_shingle_sets(rows["text"], ngram_size)
    doc_indices = np.repeat(np.arange(len(rows), dtype=np.uint64), np.diff(bounds))
    packed = np.sort(shingles << np.uint64(16) | doc_indices)
    keys = packed >> np.uint64(16)
    slots = packed.astype(np.uint16)
    is_duplicate = _duplicate_mask(keys)
    shingle_sets = np.split(shingles, bounds[1:-1])
    profiles = struct_array(
        doc_id=rows["doc_id"],
        row_key=rows["row_key"],
        set_id=pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
        ),
        size=np.diff(bounds),
        anchor=np.append(shingles.view(np.int64), 0)[bounds[:-1]]
        * (np.diff(bounds) > 0),
        shared=np.bincount(slots[is_duplicate], minlength=len(rows)),
    )

    slots[is_duplicate] = _SEVERAL
    run_starts = run_bounds(keys)[:-1]
    keys, slots = keys[run_starts], slots[run_starts]
    bucket_ids = (
        (keys >> np.uint64(16)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.int64)
    used_buckets = np.union1d(
        bucket_ids[run_bounds(bucket_ids)[:-1]],
        [profile_bucket := hash((batch,)) % num_buckets],
    )
    bucket_bounds = np.append(
        np.searchsorted(bucket_ids, used_buckets), len(bucket_ids)
    )
    columns = {
        "bucket": used_buckets.astype(np.int32),
        "batch": np.full(len(used_buckets), batch),
        "keys": binary_array(bucket_bounds, keys.astype(np.uint32)),
        "slots": binary_array(bucket_bounds, slots),
        "roster": list_array(
            offsets((used_buckets == profile_bucket) * len(rows)), profiles
        ),
    }
    return pa.record_batch(columns)


def _find_shared_slots(bucket: pa.Table) -> pa.Table:
    """For each batch, return the document slots of shingles that also occur in another batch."""
    bounds, slots = unpack_binary_array(bucket["slots"])
    slots = slots.view(np.uint16)
    keys = unpack_binary_array(bucket["keys"])[1].view(np.uint32)
    indices = np.arange(len(keys), dtype=np.uint64)
    packed = np.sort(keys.astype(np.uint64) << np.uint64(32) | indices)
    is_shared = np.zeros(len(keys), bool)
    is_shared[packed[_duplicate_mask(packed >> np.uint64(32))].astype(np.uint32)] = True
    is_shared &= slots != _SEVERAL
    shared_slots = binary_array(offsets(is_shared)[bounds // 2], slots[is_shared])
    result = pa.table(
        {"batch": bucket["batch"], "slots": shared_slots, "roster": bucket["roster"]}
    )
    sizes = pc.add(
        pc.binary_length(shared_slots), pc.list_value_length(bucket["roster"])
    )
    return result.filter(pc.greater(sizes, 0))


def _aggregate_shared_slots(shared_slots: pa.Table) -> pa.Table:
    profiles = pa.Table.from_struct_array(pc.list_flatten(shared_slots["roster"]))
    slots = unpack_binary_array(shared_slots["slots"])[1].view(np.uint16)
    shared_counts = profiles["shared"].to_numpy() + np.bincount(
        slots, minlength=len(profiles)
    )
    return profiles.drop_columns("shared").append_column(
        "shared", pa.array(shared_counts)
    )
