"""Token ids stored as length-delimited binary records, with an offset index for random access.

Record layout (little-endian)::

    uint64  length of the payload in bytes
    uint32  masked CRC-32 of the length field
    bytes   payload: token ids, two bytes each if the vocabulary allows, otherwise four
    uint32  masked CRC-32 of the payload

The output folder contains ``records/`` with one file per shard, the Parquet table ``index``, and
``manifest.json``, which is written last and lists the shards in order. Each task attempt writes a
separate file, and only files listed in the manifest are part of the dataset.
"""

import functools
import itertools
import math
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, struct, xxhash64

from fourfold.execution import create_small_df
from fourfold.llm.arrays import (
    ARROW_BATCH_BYTES_CONF,
    MAX_SLICE_BYTES,
    with_memory_release,
    list_array,
    offsets,
    slice_by_size,
    slice_texts,
    limit_arrow_batch_size,
)
from fourfold.llm.documents import text_or_empty
from fourfold.llm.text_encoder import TextEncoder
from fourfold.operators.lookup import lookup_join
from fourfold.sources import folders
from fourfold.sources.tables import write_result

SHARD_TEXT_BYTES = 160 << 20

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
# CRCs are rotated and offset by this constant so that data with embedded CRCs can still be verified.
_CRC_MASK_DELTA = 0xA282EAD8
_INDEX_SCHEMA = "doc_id long, file string, offset long, n_bytes long, tokens_before long, n_tokens long"


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def frame_record(payload: bytes) -> bytes:
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join((length, _checksum(length), payload, _checksum(payload)))


def unframe_record(record: bytes) -> bytes:
    """Validate a record's length and checksums, and return its payload."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if frame_record(payload) != record:
        raise ValueError("A token record is damaged.")
    return payload


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write one record per row in ``doc_id`` order.

    ``folder`` must not exist, and must be accessible to both Spark and PyArrow from every executor.
    Null text is treated as empty, so its record holds only the end id. Null ids sort first,
    duplicate rows are preserved, and ties on ``doc_id`` are broken by text hash. Empty input gives
    an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(TextEncoder(tokenizer_config).largest_id, end_id) < 1 << 16
        else "<u4"
    )
    records_uri = f"{folders.full_uri(spark, folder)}/records"

    @with_memory_release
    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        )
        if (batch := next(sub_batches, None)) is None:
            return
        encoder = TextEncoder(tokenizer_config)
        tokens_before = 0
        filename = f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.rec"
        fs, path = FileSystem.from_uri(records_uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}", buffer_size=1 << 20) as stream:
            while batch is not None:
                bounds, ids = encoder.encode(batch["text"])
                ids = np.insert(ids.astype(id_type), bounds[1:], end_id)
                bounds += np.arange(len(bounds))
                offset = stream.tell()
                sizes = [
                    stream.write(frame_record(tokens.tobytes()))
                    for tokens in np.split(ids, bounds[1:-1])
                ]
                entries = {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(filename, len(batch)),
                    "offset": offset + offsets(sizes)[:-1],
                    "n_bytes": sizes,
                    "tokens_before": tokens_before + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                }
                tokens_before += len(ids)
                yield pa.record_batch(entries)
                batch = next(sub_batches, None)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    min_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(text_bytes / MAX_SLICE_BYTES)
    )
    sort_keys = ("doc_id", xxhash64("text"))
    shards = texts.repartitionByRange(
        max(min_partitions, -(-text_bytes // shard_text_bytes)), *sort_keys
    )
    entries = shards.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, _INDEX_SCHEMA
    )
    with _small_arrow_batches(spark):
        token_counts = (
            write_result(entries, f"{folder}/index")
            .groupBy("file")
            .agg(F.sum("n_tokens"))
        )
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": sorted(map(list, token_counts.collect())),
    }
    folders.write_json(spark, f"{folder}/manifest.json", manifest)


@contextmanager
def _small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batch size, as write tasks also hold a sorted shard and word cache."""
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, previous_limit)


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset) and ``token_ids`` for each record.

    If ``shuffle_seed`` is set, records are read in a reproducible random order by shuffling only
    the index. A corrupt record raises an error.
    """
    manifest = folders.read_json(spark, f"{folder}/manifest.json")
    id_type = manifest["id_type"]
    records_uri = f"{folders.full_uri(spark, folder)}/records"
    token_offsets = itertools.accumulate(
        (n_tokens for _, n_tokens in manifest["shards"]), initial=0
    )
    shard_starts = list(
        zip((name for name, _ in manifest["shards"]), token_offsets, strict=False)
    )

    @with_memory_release
    def read_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, path = FileSystem.from_uri(records_uri)
        open_shard = functools.lru_cache(64)(
            lambda name: fs.open_input_file(f"{path}/{name}")
        )
        for entries in batches:
            for row_slice in slice_by_size(
                entries.field("n_bytes").to_numpy(), MAX_SLICE_BYTES // 4
            ):
                locations = zip(
                    *(field.tolist() for field in entries[row_slice].flatten()),
                    strict=True,
                )
                payloads = [
                    unframe_record(open_shard(name).read_at(size, offset))
                    for name, offset, size in locations
                ]
                ids = np.frombuffer(b"".join(payloads), id_type)
                bounds = offsets(list(map(len, payloads))) // ids.itemsize
                yield list_array(bounds, ids.astype(np.int32))

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    shards = create_small_df(spark, shard_starts, "file string, shard_start long")
    sort_keys = ["file", "offset"]
    if shuffle_seed is not None:
        sort_keys.insert(0, xxhash64(lit(shuffle_seed), "start"))
    global_index = lookup_join(index, shards, ["file"], reread=True)
    global_index = global_index.withColumn(
        "start", col("shard_start") + col("tokens_before")
    )
    # Index rows are far smaller than their records, so set parallelism by shard count, not index size.
    global_index = global_index.repartitionByRange(
        max(len(shard_starts), 1), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    token_ids = arrow_udf(read_token_ids, "array<int>")(
        struct("file", "offset", "n_bytes")
    )
    return global_index.select("doc_id", "start", token_ids.alias("token_ids"))
