import random
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fourfold.llm import queries
from fourfold.llm.sentence_pieces import decode_documents, encode_documents
from fourfold.llm.suffix_array import SuffixArray
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def model_path() -> str:
    return queries.tokenizer_file(queries.PIECE_MODEL)


@given(
    st.text("012", max_size=80),
    st.lists(st.text("12", min_size=1, max_size=7), min_size=1),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    def to_symbols(digits: str) -> list[int]:
        return [int(digit) * 300_000 for digit in digits]

    index = SuffixArray(np.array(to_symbols(text + "0")), 7)
    actual = index.occurrences(
        np.array([to_symbols(pattern.ljust(7, "0")) for pattern in patterns])
    )
    assert sorted(zip(*actual, strict=True)) == [
        (i, match.start())
        for i, pattern in enumerate(patterns)
        for match in re.finditer(f"(?={pattern})", text)
    ]


def test_encoding_matches_sentencepiece_and_round_trips(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(4)
    random_texts = (
        reference.decode(rng.choices(range(259, 32_000), k=60)) for _ in range(1500)
    )
    char_runs = (character * count for character in " =-a." for count in range(1, 70))
    rows = make_edge_case_rows(
        generate_text(100_000, 0),
        generate_text(3000, 1).replace(" ", ""),
        "a" * 5000,
        *random_texts,
        *char_runs,
    )
    encoded_df = encode_documents(make_documents(spark, rows), model_path)
    expected = sort_nulls_first(
        (doc_id, reference.encode(text or "")) for doc_id, text in rows
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "piece_ids") == expected
    assert collect_sorted_rows(
        decode_documents(encoded_df, model_path)
    ) == sort_nulls_first((doc_id, text or "") for doc_id, text in rows)


def test_encoding_matches_sentencepiece_for_very_long_words(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(7)
    words = [
        "a" * 300_001,
        "=" * 270_003,
        "".join(rng.choices("ACGT", k=300_000)),
        "ha" * 150_000,
    ]
    encoded_df = encode_documents(make_documents(spark, enumerate(words)), model_path)
    assert collect_sorted_rows(encoded_df, "doc_id", "piece_ids") == list(
        enumerate(map(reference.encode, words))
    )


@pytest.mark.parametrize("with_bytes", [True, False])
def test_unigram_model_selects_highest_scoring_segmentation(
    spark, tmp_path, with_bytes
):
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        score_and_type = b"\x15%b\x18%c" % (np.float32(score).tobytes(), piece_type)
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    # Build a synthetic model protobuf: randomly scored pieces, then trainer and normaliser specs.
    rng = random.Random(5)
    vocab = {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(80)} | set(
        "ab▁"
    )
    vocab |= {f"▁{text}" for text in vocab - {"▁"}}
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(t, -rng.uniform(1, 9), 1) for t in sorted(vocab)),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * with_bytes)
    ]
    specs = encode_field(2, b"\x18\x01\x98\x02%c" % with_bytes) + encode_field(
        3, encode_field(1, b"identity")
    )
    Path(path := str(tmp_path / "unigram.model")).write_bytes(b"".join(pieces) + specs)

    rows = list(
        enumerate("".join(rng.choices("aaabbbcc  é", k=40)) for _ in range(300))
    )
    actual = collect_sorted_rows(
        encode_documents(make_documents(spark, rows), path), "doc_id", "piece_ids"
    )
    reference = SentencePieceProcessor(model_file=path)
    assert [sorted(ids) for _, ids in actual] == [
        sorted(reference.encode(text)) for _, text in rows
    ]


def test_decoding_handles_null_control_and_invalid_ids(spark, model_path):
    rows = [(1, None), (2, [1, 2]), (3, [None, 10**6, 3 + 0xFF])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, piece_ids array<int>")
    assert collect_sorted_rows(decode_documents(encoded_df, model_path)) == [
        (1, ""),
        (2, ""),
        (3, "⁇  ⁇ \ufffd"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encoding_handles_empty_table_and_null_text(spark, model_path, rows):
    encoded_df = encode_documents(make_documents(spark, rows), model_path, verify=True)
    assert collect_sorted_rows(encoded_df) == [(1, [], 0, True)] * len(rows)


def test_encoding_matches_sentencepiece_on_sample_corpus(
    spark, medium_tables, model_path
):
    reference = SentencePieceProcessor(model_file=model_path)
    corpus_rows = collect_sorted_rows(
        queries.read_table(spark, medium_tables, "documents"), "doc_id", "text"
    )
    actual_df = queries.sentence_piece_ids(spark, medium_tables).drop("n_pieces")
    assert collect_sorted_rows(actual_df) == [
        (doc_id, reference.encode(text), True) for doc_id, text in corpus_rows
    ]
