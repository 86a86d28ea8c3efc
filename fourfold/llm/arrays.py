"""NumPy and Arrow helpers for code that runs inside tasks."""

import ctypes
import functools
import gc
import itertools
import platform
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Maximum bytes of text per vectorised call. A task's working memory is a small multiple of this.
MAX_SLICE_BYTES = 4 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def unpack_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a numeric list array, treating nulls as empty."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return offsets(lengths), np.asarray(pc.list_flatten(lists))


def binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``bounds``."""
    byte_bounds = (bounds * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_bounds),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary_array(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array, treating nulls as empty."""
    array = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = array.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_texts(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield size-limited slices of whole texts, allowing 128 bytes of overhead per row."""
    return slice_by_size(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 128, max_bytes
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python below ``MAX_SLICE_BYTES`` for the rest of the session.

    By default a batch of long texts takes up to 64 MB, and each task holds several copies of it,
    in Python and in JVM off-heap memory.
    """
    spark.conf.set(ARROW_BATCH_BYTES_CONF, MAX_SLICE_BYTES * 3 // 4)


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch function to release unused memory after each result and on completion.

    Otherwise the allocators retain it for reuse, which adds up across an executor's idle workers.
    """

    @functools.wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        for result in func(batches):
            yield result
            pa.default_memory_pool().release_unused()
        if pa.total_allocated_bytes() > MAX_SLICE_BYTES:
            gc.collect()
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper


def text_function(
    transform_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that processes texts in size-limited slices, treating nulls as empty.

    ``transform_factory`` is called once per task and returns the function applied to each slice.
    """

    @with_memory_release
    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for texts in batches:
            transform = transform or transform_factory()
            for row_slice in slice_texts(texts, max_bytes):
                yield transform(texts[row_slice].fill_null(""))

    return arrow_udf(transform_batches, return_type)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group batches sorted by the integer column ``key_col``, without holding a group in memory."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy()
            for start, stop in itertools.pairwise(run_bounds(keys)):
                yield keys[start], batch.slice(start, stop - start)

    for _, group in itertools.groupby(iter_runs(), itemgetter(0)):
        yield map(itemgetter(1), group)
