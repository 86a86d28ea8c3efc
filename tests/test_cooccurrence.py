import pyarrow.parquet as pq
import pytest

from fourfold.execution import create_small_df
from fourfold.operators.cooccurrence import (
    context_pairs,
    cooccurrence,
    prune_cooccurrence,
    weight_cooccurrence,
)
from fourfold.operators.vocabulary import (
    build_vocabulary,
    encode_lines,
    tokenize,
    word_counts,
)
from fourfold.plans import corpus, corpus_sql
from tests.support import assert_matches_sql, collect_sorted_rows


def create_lines_df(spark, *lines):
    return create_small_df(spark, list(enumerate(lines)), "line_id bigint, line string")


def encode_corpus(lines):
    return encode_lines(lines, build_vocabulary(word_counts(lines)))


def test_word_counts_are_sorted_across_output_files(
    spark, small_tables, all_partitions
):
    files = sorted(corpus.word_counts(spark, small_tables).inputFiles())
    sort_keys = [
        (-row["freq"], row["word"])
        for f in files
        for row in pq.read_table(f).to_pylist()
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


def test_tokenize_splits_only_on_unicode_whitespace(spark):
    unsplit_token = "c\N{ZERO WIDTH SPACE}d"
    lines = create_lines_df(
        spark,
        f" A,\tB\N{NO-BREAK SPACE} {unsplit_token}\N{IDEOGRAPHIC SPACE}ΟΔΟΣ ",
        "\t",
    )
    assert collect_sorted_rows(tokenize(lines)) == [
        (0, 0, "a,"),
        (0, 1, "b"),
        (0, 2, unsplit_token),
        (0, 3, "οδος"),
    ]


def test_vocabulary_breaks_frequency_ties_by_code_point(spark):
    vocabulary = build_vocabulary(word_counts(create_lines_df(spark, "🌿 ｚ é z b b")))
    assert [word for _, word in collect_sorted_rows(vocabulary, "word_id", "word")] == [
        "b",
        "z",
        "é",
        "ｚ",
        "🌿",
    ]


def test_worked_example_preserves_distances_when_pruning_rare_words(spark):
    lines = create_lines_df(spark, "a b a", "B c A", "a", "")
    vocabulary = build_vocabulary(word_counts(lines))
    cells = cooccurrence(encode_lines(lines, vocabulary))
    assert collect_sorted_rows(vocabulary) == [("a", 0, 4), ("b", 1, 2), ("c", 2, 1)]
    assert collect_sorted_rows(cells) == [
        (0, 0, 0.5, 1),
        (1, 0, 2.5, 3),
        (2, 0, 1.0, 1),
        (2, 1, 1.0, 1),
    ]

    pruned_early = cooccurrence(
        encode_lines(lines, build_vocabulary(word_counts(lines), 1))
    )
    pruned_late = prune_cooccurrence(cells, vocabulary, freq_above=1)
    assert (
        collect_sorted_rows(pruned_early)
        == collect_sorted_rows(pruned_late)
        == collect_sorted_rows(cells)[:2]
    )


def test_context_pairs_cover_entire_long_line(spark):
    length = 30_000
    pairs = context_pairs(
        encode_corpus(
            create_lines_df(spark, " ".join(f"w{i % 97}" for i in range(length)))
        )
    )
    expected = sum(min(pos, 15) for pos in range(length)), length - 1, 15
    assert (
        tuple(pairs.selectExpr("count(*)", "max(pos)", "max(distance)").first())
        == expected
    )


@pytest.mark.parametrize("window", [1, 15, 50])
def test_sums_reciprocal_distances_for_any_window_size(spark, window):
    (cell,) = cooccurrence(
        encode_corpus(create_lines_df(spark, "a " * 60)), window
    ).collect()
    assert cell.x == pytest.approx(
        sum((60 - dist) / dist for dist in range(1, window + 1)), rel=1e-12
    )


def test_weights_saturate_at_one(spark):
    cells = create_small_df(spark, [[6.25], [100.0], [250.0]], "x double")
    assert collect_sorted_rows(weight_cooccurrence(cells)) == [
        (6.25, 0.125),
        (100, 1),
        (250, 1),
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(corpus.encode_lines, corpus_sql.ENCODE_LINES, id="encode_lines"),
        pytest.param(
            corpus.training_cells, corpus_sql.TRAINING_CELLS, id="training_cells"
        ),
        pytest.param(
            corpus.top_context_words, corpus_sql.TOP_CONTEXT_WORDS, id="top_words"
        ),
    ],
)
def test_matches_sql_when_vocabulary_exceeds_broadcast_threshold(
    spark, small_tables, broadcast_budget, query, sql
):
    broadcast_budget(2000)
    assert_matches_sql(query(spark, small_tables), sql, small_tables)
