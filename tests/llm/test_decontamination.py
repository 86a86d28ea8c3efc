import re

import pytest

from fourfold.execution import create_small_df
from fourfold.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    *((item_id, generate_text(40, item_id)) for item_id in range(6)),
    (10, generate_text(40, 0)),
    (11, "Two words"),
    (12, "ΣΟΦΟΣ"),
    (13, "école à la plage"),
    (14, "la " * 12),
    (15, None),
    (16, "?!"),
    (None, "nameless item here"),
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text))
        for item_id, text in BENCHMARK_ITEMS
        if split_words(text)
    ):
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(item_ids - {None})


@pytest.fixture
def benchmark(spark):
    return with_conflicting_columns(
        create_small_df(
            spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id long, text string"
        )
    )


@pytest.mark.parametrize("budget", [10**8, 0])
def test_contamination_matches_brute_force_with_single_or_multiple_blocks(
    spark, benchmark, broadcast_budget, budget
):
    broadcast_budget(budget)
    first_item = generate_text(40, 0).split()
    second_item = generate_text(40, 1).split()
    rows = make_edge_case_rows(
        f"{', '.join(first_item[3:20])} {generate_text(5, 9)} {' '.join(second_item[30:])}",
        " ".join(first_item[:9] + ["gap"] + first_item[10:19]),
        "TWO-WORDS two words. Nameless item here",
        "École à la plage, σοφος; éCOLE à LA plage",
        "la " * 9 + "x " + "la " * 25,
        f"{generate_text(60_000, 7)} {' '.join(second_item[:10])}",
    )
    result = find_contamination(make_documents(spark, rows), benchmark)
    expected = sort_nulls_first(
        (doc_id, *brute_force(text)) for doc_id, text in set(rows)
    )
    assert (
        collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )
    assert not re.search(
        "Python|Pandas|InArrow|SortMergeJoin", get_executed_plan(result)
    )


def test_lower_containment_threshold_detects_edited_passage(spark):
    benchmark_df = create_small_df(
        spark, [(1, "a b c d e f g h i j")], "item_id long, text string"
    )
    texts = ["z a b c d X f g h i j z", "a b c X e f X h i j", "b c d e f g h i j"]
    result = find_contamination(
        make_documents(spark, enumerate(texts)), benchmark_df, min_containment=0.6
    )
    assert collect_sorted_rows(result, "doc_id", "spans") == [
        (0, [(1, 11)]),
        (1, []),
        (2, []),
    ]


def test_only_contaminated_rows_are_dropped(spark, benchmark):
    clean = [(1, "fine"), (1, "fine"), (2, None), (None, "also fine")]
    docs = make_documents(
        spark, [*clean, (1, "just two words"), (None, generate_text(12, 3))]
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(make_documents(spark, clean))


def test_empty_tables(spark, benchmark):
    assert find_contamination(make_documents(spark, []), benchmark).count() == 0
    result = find_contamination(
        make_documents(spark, [(1, "two words")]), benchmark.limit(0)
    )
    assert collect_sorted_rows(result, "n_words", "n_hit", "spans", "item_ids") == [
        (2, 0, [], [])
    ]
