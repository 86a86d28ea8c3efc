"""SentencePiece encoding (via suffix array matching) and decoding.

Each task concatenates the uncached words in a batch, builds a suffix array over them, finds all
occurrences of each piece by binary search, and relaxes the lattice edges in position order. The
sentencepiece library is used only for text normalization. No shuffle is required.
"""

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline

from fourfold.llm import piece_model
from fourfold.llm.arrays import (
    MAX_SLICE_BYTES,
    unpack_binary_array,
    list_array,
    unpack_list_array,
    offsets,
    slice_by_size,
    struct_array,
    text_function,
)
from fourfold.llm.documents import select_id_and_text
from fourfold.llm.piece_lattice import (
    UNKNOWN_PIECE,
    ViterbiRule,
    BpeMergeRule,
    relax_lattice,
)
from fourfold.llm.piece_model import SPACE_MARK, PieceModel
from fourfold.llm.suffix_array import SuffixArray
from fourfold.llm.words import ChunkCache, split_into_chunks

# Input bytes per suffix array and lattice, which need about 200 times that much memory.
_LATTICE_BYTES = 1 << 16
_UNKNOWN_TEXT = " ⁇ "


class _Segmenter:
    """Segments words into pieces, which are stored in arrays longest first and indexed from 1."""

    def __init__(self, model: PieceModel):
        normal_ids = sorted(
            model.ids_of(piece_model.NORMAL), key=lambda i: -len(model.texts[i])
        )
        texts = ["?", *(model.texts[i] for i in normal_ids)]
        if model.algorithm not in (piece_model.UNIGRAM, piece_model.BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if {piece_model.USER_DEFINED, piece_model.UNUSED} & set(model.kinds):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        if any(" " in text.lstrip(" ") for text in texts):
            raise ValueError("Models whose pieces span words are not supported.")

        self._ids = np.array(model.ids_of(piece_model.UNKNOWN) + normal_ids, np.int32)
        self._lengths = np.array([len(text) for text in texts])
        self._letters = np.array(texts).view(np.uint32).reshape(len(texts), -1)
        sorted_byte_ids = sorted(
            model.ids_of(piece_model.BYTE), key=model.texts.__getitem__
        )
        self._byte_ids = np.array(sorted_byte_ids, np.int32)
        scores = np.array(model.scores)[self._ids]
        is_bpe = model.algorithm == piece_model.BPE
        self._rule = BpeMergeRule(texts, scores) if is_bpe else ViterbiRule(scores)

    def encode(self, words: pa.Array) -> pa.Array:
        slices = slice_by_size(
            np.diff(unpack_binary_array(words)[0]) + 1, _LATTICE_BYTES
        )
        return pa.concat_arrays(
            [self._encode_words(words[word_slice]) for word_slice in slices]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        byte_bounds, data = unpack_binary_array(words)
        is_first_byte = data & 0xC0 != 0x80
        word_bounds = offsets(is_first_byte)[byte_bounds]
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")

        alphabet = np.zeros(max(code_points.max(), self._letters.max()) + 1, np.int64)
        alphabet[code_points] = 1
        alphabet *= np.cumsum(alphabet)
        symbols = np.insert(alphabet[code_points], word_bounds[1:], 0)
        path = relax_lattice(
            len(symbols), *self._edges(symbols, alphabet), self._lengths, self._rule
        )
        path = path[symbols > 0]

        is_unknown = path == UNKNOWN_PIECE
        counts = (path >= 0).astype(np.int64)
        if len(self._byte_ids):
            byte_widths = np.diff(np.flatnonzero(is_first_byte), append=len(data))
            counts[is_unknown] = byte_widths[is_unknown]
        ids = np.repeat(self._ids[path], counts)
        if len(self._byte_ids):
            ids[np.repeat(is_unknown, counts)] = self._byte_ids[
                data[np.repeat(is_unknown, byte_widths)]
            ]
        return list_array(offsets(counts)[word_bounds], ids)

    def _edges(
        self, symbols: np.ndarray, alphabet: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece index of every match and unknown character."""
        length_mask = np.arange(self._letters.shape[1]) < self._lengths[:, None]
        patterns = alphabet[self._letters] * length_mask
        candidates = np.flatnonzero(
            self._rule.usable & ((patterns > 0) == length_mask).all(axis=1)
        )
        matches, starts = SuffixArray(symbols, patterns.shape[1]).occurrences(
            patterns[candidates]
        )
        known_symbols = patterns[candidates[self._lengths[candidates] == 1], 0]
        unknown_positions = np.flatnonzero(
            ~np.isin(symbols, np.append(known_symbols, 0))
        )
        pieces = np.append(
            candidates[matches], np.full(len(unknown_positions), UNKNOWN_PIECE)
        )
        return np.append(starts, unknown_positions), pieces

    def fuse_unknowns(self, bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Collapse consecutive unknown pieces into one, unless the model has byte fallback."""
        if len(self._byte_ids):
            return list_array(bounds, ids)
        is_unknown = ids == self._ids[UNKNOWN_PIECE]
        keep_mask = ~(np.append(is_unknown, False) & np.append(False, is_unknown))
        keep_mask[bounds] = True
        return list_array(offsets(keep_mask)[bounds], ids[keep_mask[:-1]])


class _PieceDecoder:
    """Decodes piece ids to text using an id-to-bytes lookup table."""

    def __init__(self, model: PieceModel):
        converters = {
            piece_model.CONTROL: lambda _: b"",
            piece_model.UNKNOWN: lambda _: _UNKNOWN_TEXT.encode(),
            piece_model.BYTE: lambda text: bytes([int(text.strip("<>"), 16)]),
        }
        pieces = zip(model.kinds, model.texts, strict=True)
        self._surfaces = pa.array(
            [converters.get(kind, str.encode)(text) for kind, text in pieces]
        )
        self._unknown = model.ids_of(piece_model.UNKNOWN)[0]
        self._prefix = " " * model.adds_space

    def spell(self, id_lists: pa.Array) -> pa.Array:
        bounds, ids = unpack_list_array(id_lists)
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        byte_bounds, data = unpack_binary_array(
            self._surfaces.take(ids.astype(np.int32))
        )
        spans = itertools.pairwise(byte_bounds[bounds])
        texts = (str(data[start:stop], "utf-8", "replace") for start, stop in spans)
        return pa.array(
            (text.removeprefix(self._prefix) for text in texts), pa.string()
        )


def encode_documents(
    docs: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``piece_ids`` (without BOS/EOS) and ``n_pieces``.

    For BPE models, the ids match the sentencepiece library. For unigram models, they can differ
    only when paths tie on score. ``verify`` decodes the ids and adds a ``round_trip`` column, which
    is false where normalization changed the text.

    Null text is treated as empty and has no pieces. Null ids and duplicate rows are preserved, and
    empty input returns no rows. Other columns are ignored.
    """
    model = PieceModel.load(model_path)
    segmenter = _Segmenter(model)
    decoder = _PieceDecoder(model)
    serialized = model.serialized

    def encode(
        normalize: Callable[[str], str], cache: ChunkCache, texts: pa.Array
    ) -> pa.Array:
        normalized = (
            normalize(text.as_py()).replace(SPACE_MARK, " ") for text in texts
        )
        ids = segmenter.fuse_unknowns(
            *cache.encode(split_into_chunks(pa.array(normalized, pa.string())))
        )
        checks = {"round_trip": pc.equal(decoder.spell(ids), texts)} if verify else {}
        return struct_array(
            piece_ids=ids, n_pieces=ids.value_lengths().cast(pa.int64()), **checks
        )

    def create_encoder():
        processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        return functools.partial(
            encode, processor.normalize, ChunkCache(segmenter.encode)
        )

    schema = "piece_ids array<int>, n_pieces long" + ", round_trip boolean" * verify
    encoded = text_function(create_encoder, schema, MAX_SLICE_BYTES // 4)("text")
    return select_id_and_text(docs).select("doc_id", inline(array(encoded)))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``piece_ids``, returning ``doc_id`` and ``text``.

    Null arrays are treated as empty, and null or out-of-range ids as the unknown piece. Control
    pieces produce no output, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = _PieceDecoder(PieceModel.load(model_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(
                np.diff(unpack_list_array(id_lists)[0]), MAX_SLICE_BYTES // 4
            ):
                yield decoder.spell(id_lists[row_slice])

    return encoded.select(
        "doc_id", arrow_udf(decode, "string")("piece_ids").alias("text")
    )
