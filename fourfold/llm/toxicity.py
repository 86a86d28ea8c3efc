"""Toxic span tagging with a conditional random field (CRF), and document scoring from its marginals.

Labels are usually document-level, so training first derives weak token labels: a token is toxic if
its document is toxic and the token has a cue, a feature that occurs in toxic documents far more
often than expected by chance. A small logistic model maps a document's marginals to its score.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    log,
    octet_length,
    xxhash64,
)

from fourfold.execution import materialize_parquet
from fourfold.llm.arrays import (
    unpack_binary_array,
    with_memory_release,
    list_array,
    unpack_list_array,
    mix64,
    offsets,
    concat_ranges,
    run_bounds,
    struct_array,
    text_function,
    slice_texts,
)
from fourfold.llm.chain_crf import ChainCrf, fit_chain_crf, forward_backward
from fourfold.llm.documents import (
    repartition_if_small,
    select_id_and_text,
    text_or_empty,
)
from fourfold.llm.words import Words, find_words
from fourfold.operators.lookup import lookup_join

# Token features are the lowercased word and its byte prefixes, hashed to this many bits.
_FEATURE_BITS = 22
_STEM_BYTES = (4, 5, 6, 7)
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_NON_ASCII_SEPARATOR_PATTERN = r"[^\pL\pM\pN\x00-\x7F]"
_SEQUENCE_TOKENS = 16
# Text size limit per vectorized slice. Token features and marginals need many times more memory.
_MAX_SLICE_BYTES = 1 << 20
# Minimum odds ratio and log-likelihood ratio for a feature to qualify as a cue.
_CUE_ODDS, _CUE_EVIDENCE = 20.0, 8.0
_L2_PENALTY = 1.0
# Marginals below this are excluded from a document's sum, as they would only reflect its length.
_NOISE = 0.1

_SUMMARY_FIELDS = ("n_tokens", "expected_toxic", "peak")
_TAGGING_SCHEMA = (
    "score double, n_tokens long, expected_toxic double, peak double, "
    "spans array<struct<start: int, end: int, probability: double>>"
)


def _tokens(texts: pa.Array) -> tuple[pa.Array, Words, np.ndarray]:
    """Return normalized texts (code point offsets preserved), their words and per-word features."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    words = find_words(normalized, _IS_WORD_BYTE)
    prefixes = words.heads()
    stem_hashes = (
        mix64(prefixes << np.uint64(64 - 8 * size) | np.uint64(size))
        for size in _STEM_BYTES
    )
    features = [
        hashes >> np.uint64(64 - _FEATURE_BITS)
        for hashes in (words.hashes(), *stem_hashes)
    ]
    return normalized, words, np.array(features, np.int32).T


def _document_features(
    n_tokens: np.ndarray, expected_toxic: np.ndarray, peak: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(peak)), np.log1p(n_tokens), np.log1p(expected_toxic), peak]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class ToxicityModel(NamedTuple):
    chain: ChainCrf
    score_weights: np.ndarray

    def tag(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``n_tokens``, ``expected_toxic`` (sum of marginals above
        0.1), ``peak`` (maximum marginal) and ``spans``. Spans are runs of tokens with a toxic
        probability above 0.5, with ``start`` and ``end`` as code point offsets.
        """

        def make_tagger():
            weights = np.zeros(1 << _FEATURE_BITS, np.float32)
            weights[self.chain.features] = self.chain.weights
            return functools.partial(self._tag, weights)

        return text_function(make_tagger, _TAGGING_SCHEMA, _MAX_SLICE_BYTES)(text)

    def _tag(self, weights: np.ndarray, texts: pa.Array) -> pa.Array:
        normalized, words, features = _tokens(texts)
        emissions = sum(weights[column] for column in features.T) + self.chain.bias
        marginals, _ = forward_backward(emissions, words.bounds, self.chain.transition)
        n_tokens = np.diff(words.bounds)
        padded = np.append(marginals, 0)
        expected_toxic = np.add.reduceat(
            padded * (padded > _NOISE), words.bounds[:-1]
        ) * (n_tokens > 0)
        peak = np.maximum.reduceat(padded, words.bounds[:-1]) * (n_tokens > 0)
        score = _sigmoid(
            _document_features(n_tokens, expected_toxic, peak) @ self.score_weights
        )
        return struct_array(
            score=score * (n_tokens > 0),
            n_tokens=n_tokens,
            expected_toxic=expected_toxic,
            peak=peak,
            spans=_extract_toxic_spans(
                unpack_binary_array(normalized)[0], words, marginals
            ),
        )


def _extract_toxic_spans(
    text_bounds: np.ndarray, words: Words, marginals: np.ndarray
) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals > 0.5)
    text_indices = np.searchsorted(words.bounds, toxic_indices, "right") - 1
    runs = run_bounds(toxic_indices - np.arange(len(toxic_indices)) + text_indices)
    first = toxic_indices[runs[:-1]]
    last = toxic_indices[runs[1:] - 1]
    span_text_indices = text_indices[runs[:-1]]
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        bounds = np.stack([text_bounds[span_text_indices], byte_offsets])
        return np.diff(bounds - np.searchsorted(continuation_offsets, bounds), axis=0)[
            0
        ].astype(np.int32)

    spans = struct_array(
        start=to_code_point_offsets(words.starts[first]),
        end=to_code_point_offsets(words.starts[last] + words.lengths[last]),
        probability=np.maximum.reduceat(marginals[toxic_indices], runs[:-1]),
    )
    return list_array(
        np.searchsorted(span_text_indices, np.arange(len(text_bounds))), spans
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_sequences: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

    Samples at most ``max_documents`` labelled ids by hash, and fits the CRF on at most
    ``max_sequences`` sequences of up to 16 tokens. Null or invalid labels are ignored, texts are
    deduplicated, and conflicting labels resolve to toxic. Without toxic examples, the model
    classifies every document as clean.
    """
    valid_labels = labels.filter(
        isnotnull("doc_id") & col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = materialize_parquet(
        doc_labels.orderBy(xxhash64("doc_id")).limit(max_documents), "toxic-labels"
    )
    labelled_docs = lookup_join(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], reread=True
    )
    examples = labelled_docs.groupBy(text_or_empty().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    examples = materialize_parquet(examples, "toxic-examples")

    sequences = _sample_tagged_sequences(
        examples, _select_toxic_features(examples), max_sequences
    )
    bounds, tags = unpack_list_array(sequences["tags"])
    features = unpack_list_array(sequences["features"])[1].reshape(
        len(tags), 1 + len(_STEM_BYTES)
    )
    uncalibrated = ToxicityModel(
        fit_chain_crf(features, tags.astype(bool), bounds, _L2_PENALTY), np.zeros(4)
    )

    tagged = examples.select("toxic", inline(array(uncalibrated.tag("text"))))
    targets, *summary = map(
        np.asarray, tagged.select("toxic", *_SUMMARY_FIELDS).toArrow().columns
    )
    return uncalibrated._replace(
        score_weights=_calibrate(_document_features(*summary), targets)
    )


def _iter_labelled_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield labels, token counts and token features for each size-limited slice of examples."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], _MAX_SLICE_BYTES):
            _, words, features = _tokens(batch["text"][row_slice])
            yield batch["toxic"][row_slice].to_numpy(), np.diff(words.bounds), features


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and clean counts and its toxic document frequency, per slice."""
    for labels, token_counts, features in _iter_labelled_tokens(batches):
        doc_keys = (
            np.repeat(np.arange(len(token_counts)), token_counts) << _FEATURE_BITS
        )
        first_indices = np.unique(doc_keys | features[:, 0], return_index=True)[1]
        occurrences = doc_keys[first_indices, None] | features[first_indices]
        is_toxic = labels[occurrences[:, 0] >> _FEATURE_BITS] == 1
        feature_ids = np.sort(features[first_indices], axis=None)
        feature_ids = feature_ids[run_bounds(feature_ids)[:-1]].astype(np.int64)
        counts = np.zeros((3, len(feature_ids)), np.int64)
        for row, subset in enumerate(
            (
                occurrences[is_toxic],
                occurrences[~is_toxic],
                np.unique(occurrences[is_toxic]),
            )
        ):
            subset_ids, frequencies = np.unique(
                subset % (1 << _FEATURE_BITS), return_counts=True
            )
            counts[row, np.searchsorted(feature_ids, subset_ids)] = frequencies
        yield pa.record_batch(
            [feature_ids, *counts], ["feature", "toxic", "clean", "toxic_documents"]
        )


def _select_toxic_features(examples: DataFrame) -> np.ndarray:
    """Select cue features found in at least two toxic documents. Words count once per document."""
    # An uninformative feature occurs in toxic documents roughly in proportion to their share of text.
    bytes_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(octet_length("text"))).collect()
    )
    base_rate = (bytes_by_label.get(1, 0) + 1) / (sum(bytes_by_label.values()) + 2)
    partial_counts = examples.mapInArrow(
        with_memory_release(_count_features),
        "feature long, toxic long, clean long, toxic_documents long",
    )
    counts = partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = sum(
        coalesce(observed * log(observed / ((toxic + clean) * expected_rate)), lit(0))
        for observed, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    is_cue = (toxic * (1 - base_rate) >= _CUE_ODDS * base_rate * clean) & (
        log_likelihood_ratio >= _CUE_EVIDENCE
    )
    cues = counts.filter(is_cue).filter("toxic_documents > 1").select("feature")
    return cues.toArrow()["feature"].to_numpy()


def _sample_tagged_sequences(
    examples: DataFrame, cues: np.ndarray, max_sequences: int
) -> pa.Table:
    """Sample token sequences, half with a cue. Stratifying on words alone keeps the fit unbiased."""

    @with_memory_release
    def split_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, token_counts, features in _iter_labelled_tokens(batches):
            has_cue = np.isin(features, cues, kind="table").any(axis=1)
            bounds = np.flatnonzero(
                np.append(concat_ranges(0, token_counts) % _SEQUENCE_TOKENS == 0, True)
            )
            columns = {
                "has_cue": np.diff(offsets(has_cue)[bounds]) > 0,
                "features": list_array(bounds * features.shape[1], features.ravel()),
                "tags": list_array(
                    bounds, pa.array(has_cue & np.repeat(labels == 1, token_counts))
                ),
            }
            yield pa.record_batch(columns)

    sequences = examples.mapInArrow(
        split_sequences, "has_cue boolean, features array<int>, tags array<boolean>"
    )
    strata = (
        sequences.filter(col("has_cue") == has_cue).orderBy(
            xxhash64("features", "tags")
        )
        for has_cue in (True, False)
    )
    return pa.concat_tables(
        stratum.limit(max_sequences // 2).toArrow() for stratum in strata
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, with a prior biased toward the clean class."""
    prior = np.array([-2.0, 0, 0, 0])
    penalty = np.diag([0.1, 1, 1, 1])
    weights = prior
    for _ in range(30):
        scores = _sigmoid(features @ weights)
        hessian = features.T * (scores * (1 - scores)) @ features + penalty
        gradient = features.T @ (labels - scores) - penalty @ (weights - prior)
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(1, np.abs(step).max() / 2)
    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the ``model.tag`` fields per row, scoring each full text independently.

    Null text is treated as empty, and text without words scores 0. Null ids and duplicate rows are
    preserved, and empty input gives empty output. Other columns are ignored.
    """
    return select_id_and_text(docs).select("doc_id", inline(array(model.tag("text"))))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return repartition_if_small(docs).filter(model.tag("text")["score"] < threshold)
