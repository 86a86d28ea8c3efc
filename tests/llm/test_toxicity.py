import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fourfold.execution import create_small_df
from fourfold.llm import queries, toxicity
from fourfold.llm.chain_crf import fit_chain_crf, forward_backward
from fourfold.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Fictional insults used to generate toxic examples.
INSULTS = ["wretched gnarf", "blörk", "zounderkite"]


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, list(rows), "doc_id long, toxic int")
    )


def generate_toxic_text(words: int, seed: int) -> str:
    rng = random.Random(seed)
    tokens = generate_text(words, seed).split()
    for insult in rng.choices(INSULTS, k=3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (generate_text if doc_id % 4 else generate_toxic_text)(20 + doc_id, doc_id),
        )
        for doc_id in range(200)
    ]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(202)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
    ]
    return fit_toxicity(
        make_documents(spark, [*rows, (200, None), rows[0]]), labels(spark, label_rows)
    )


@pytest.mark.parametrize("transition", [-3.0, 0.0, 5.0])
def test_marginals_match_brute_force_enumeration(transition):
    emissions = np.random.default_rng(0).normal(-2, 3, 20)
    offsets = np.array([0, 1, 1, 12, 20])
    expected_marginals, expected_pair_count = [], 0
    for seq_emissions in np.split(emissions, offsets[1:-1]):
        tags = np.array(list(itertools.product([0, 1], repeat=len(seq_emissions))))
        pair_counts = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ seq_emissions + transition * pair_counts)
        expected_marginals.extend(weights @ tags / weights.sum())
        expected_pair_count += weights @ pair_counts / weights.sum()
    actual = forward_backward(emissions, offsets, transition)
    np.testing.assert_allclose(
        [*actual[0], actual[1]], [*expected_marginals, expected_pair_count], atol=1e-7
    )


def test_crf_learns_context_dependent_toxicity():
    words = np.tile([0, 1, 2, 0, 0, 2, 0], 50)
    tags = np.tile([0, 1, 1, 0, 0, 0, 0], 50) == 1
    offsets = np.arange(0, 351, 7)
    crf = fit_chain_crf(words[:, None], tags, offsets, l2=0.1, iterations=150)
    marginals, _ = forward_backward(
        crf.weights[words] + crf.bias, offsets, crf.transition
    )
    assert np.abs(marginals - tags).max() < 0.1


def test_spans_use_code_point_offsets_into_full_text(spark, model):
    text = f"😀 İ ẞ {generate_text(100_000, 999)} “WRETCHED  gnarf”, ba Blörk"
    scored_df = score_toxicity(
        make_documents(spark, [(1, "é blörk"), (2, text)]).coalesce(1), model
    )
    spans = collect_sorted_rows(scored_df, "doc_id", "spans")[1][1]
    assert [text[span.start : span.end] for span in spans] == [
        "WRETCHED  gnarf",
        "Blörk",
    ]


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark, model):
    rows = make_edge_case_rows(
        toxic_text := generate_toxic_text(50, 500), generate_text(50, 501)
    )
    scores = collect_sorted_rows(
        score_toxicity(make_documents(spark, rows), model), "doc_id", "score"
    )
    expected = sort_nulls_first((doc_id, text == toxic_text) for doc_id, text in rows)
    assert [(doc_id, score >= 0.5) for doc_id, score in scores] == expected
    assert all(0 <= score <= 1 for _, score in scores)
    clean_df = make_documents(spark, [row for row in rows if row[1] != toxic_text])
    assert collect_sorted_rows(
        drop_toxic(make_documents(spark, rows), model)
    ) == collect_sorted_rows(clean_df)
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, marks):
    docs_df = make_documents(spark, [(1, generate_toxic_text(9, 1))])
    assert drop_toxic(docs_df, fit_toxicity(docs_df, labels(spark, marks))).count() == 1


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    true_positives_expr = F.sum(col("predicted") * col("toxic"))
    true_positives, predicted_positives, actual_positives = labelled_df.agg(
        true_positives_expr, F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives >= 0.9 * actual_positives
        and true_positives >= 0.95 * predicted_positives
    )


def test_feature_counting_allocates_memory_only_for_observed_features():
    batch = pa.record_batch({"text": ["ab ab", "ab", "ab", ""], "toxic": [1, 1, 0, 0]})
    list(toxicity._count_features([batch.slice(3)]))
    tracemalloc.start()
    (counts,) = toxicity._count_features([batch])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = {"toxic": 2, "clean": 1, "toxic_documents": 2}
    assert counts.drop_columns("feature").to_pylist() == [expected] * 5
    assert peak_bytes < 1 << 20
