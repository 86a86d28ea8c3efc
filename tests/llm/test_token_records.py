import itertools
import json
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from fourfold.llm import queries, text_encoder, words
from fourfold.llm.token_records import read_token_records, write_token_records
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return queries.tokenizer_file(queries.BYTE_TOKENIZER)


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(words, "CACHE_BYTES", 2000)
    tokenizer_json = Path(queries.tokenizer_file(name)).read_text()
    rng = random.Random(6)
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = text_encoder.TextEncoder(tokenizer_json)
    fragments = [
        *"    ab1.,'s\n\té😀\u00a0\u2003\u0085\u180e\x1c\x7f",
        "<|endoftext|>",
        "the",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(200)
        ]
        offsets, ids = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [ids_of(reference, text) for text in texts]


def test_records_round_trip_in_order_and_shuffled(spark, tmp_path, tokenizer_path):
    reference = Tokenizer.from_file(tokenizer_path)
    output_dir = str(tmp_path / "to kens")
    rows = make_edge_case_rows(
        *(generate_text(50, seed) for seed in range(60)), generate_text(100_000, 0)
    )
    write_token_records(
        make_documents(spark, rows),
        output_dir,
        tokenizer_path,
        7,
        shard_text_bytes=100_000,
    )
    assert len(list(Path(output_dir, "records").iterdir())) > 3

    actual = collect_sorted_rows(
        read_token_records(spark, output_dir), "start", "doc_id", "token_ids"
    )
    expected = sort_nulls_first(
        (doc_id, [*ids_of(reference, text), 7]) for doc_id, text in rows
    )
    assert sort_nulls_first(row[1:] for row in actual) == expected
    assert [row[1] for row in actual] == [doc_id for doc_id, _ in expected]
    offsets = list(
        itertools.accumulate((len(row[2]) for row in actual[:-1]), initial=0)
    )
    assert [row[0] for row in actual] == offsets

    shuffled_rows, same_seed_rows, other_seed_rows = (
        read_token_records(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled_rows == same_seed_rows != other_seed_rows
    assert (
        sorted((row.start, row.doc_id, row.token_ids) for row in other_seed_rows)
        == actual
    )


def test_record_framing_and_corruption_detection(spark, tmp_path, tokenizer_path):
    output_dir = tmp_path / "tokens"
    write_token_records(
        make_documents(spark, [(1, "Hello")]), str(output_dir), tokenizer_path
    )
    shard_path = (
        output_dir
        / "records"
        / json.loads((output_dir / "manifest.json").read_text())["shards"][0][0]
    )
    record = shard_path.read_bytes()
    crc = zlib.crc32(struct.pack("<HH", 15496, 0))
    masked_crc = ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32
    assert struct.unpack("<Q4xHHI", record) == (4, 15496, 0, masked_crc)

    # Orphaned shards from failed task attempts are ignored; corrupted records raise an error.
    shard_path.with_name("shard-00000000-lost.rec").write_bytes(record[:9])
    assert collect_sorted_rows(read_token_records(spark, str(output_dir))) == [
        (1, 0, [15496, 0])
    ]
    shard_path.write_bytes(record[:12] + b"\xff" + record[13:])
    with pytest.raises(PythonException, match="damaged"):
        read_token_records(spark, str(output_dir)).collect()
    with pytest.raises(FileExistsError):
        write_token_records(make_documents(spark, []), str(output_dir), tokenizer_path)


def test_empty_table_round_trips(spark, tmp_path, tokenizer_path):
    write_token_records(
        make_documents(spark, []), str(tmp_path / "tokens"), tokenizer_path
    )
    assert read_token_records(spark, str(tmp_path / "tokens")).collect() == []


def test_sample_corpus_digests_match_reference(spark, small_tables, tokenizer_path):
    reference = Tokenizer.from_file(tokenizer_path)
    offset = 0
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
    ):
        ids = np.array([*ids_of(reference, text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.token_record_digests(spark, small_tables))
        == expected
    )
