import random
from fractions import Fraction

import pytest

from fourfold.llm import shingles, tree_search
from fourfold.llm.components import connected_components
from fourfold.llm.jaccard_join import drop_near_duplicates, group_by_jaccard
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
    find_reachable_nodes,
)
from tests.support import collect_sorted_rows


def brute_force(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        offsets = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[i : i + width]) for i in offsets}

    shingle_sets = [get_shingles(text) for _, text in rows]
    min_similarity = Fraction(threshold)
    links = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a & b and len(a & b) >= min_similarity * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    component_doc_ids = [
        {rows[j][0] for j in find_reachable_nodes(links, i)} - {None}
        for i in range(len(rows))
    ]
    return sort_nulls_first(
        (
            rows[i][0],
            len(shingle_sets[i]),
            min(component_doc_ids[i], default=None),
            len(links[i]),
        )
        for i in range(len(rows))
    )


def make_synthetic_corpus() -> list[str]:
    rng = random.Random(2)
    words = generate_text(400, 0).split()
    passage = generate_text(60, 1)

    def replace_random_words(base_words: list[str], n_edits: int) -> str:
        positions = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    long_doc_words = generate_text(30_000, 2).split()
    return [
        *(replace_random_words(words[:100], rng.randint(0, 4)) for _ in range(80)),
        *(" ".join(words[i : i + 60]) for i in range(100, 340, 6)),
        *(
            f"{passage} {generate_text(rng.randint(1, 25), seed)}"
            for seed in range(10, 60)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(60)),
        *(replace_random_words(long_doc_words, 100) for _ in range(2)),
        "q w e r t y u",
        "q w e r t y u i",
        "Q  W\tE R T Y U I O",
        "École",
        "école",
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_shingles"), [(5, "0.75", 700), (2, "0.5", 10**6)]
)
def test_links_and_groups_match_brute_force(
    spark, monkeypatch, width, threshold, block_shingles
):
    monkeypatch.setattr(shingles, "BUCKET_TEXT_BYTES", 20_000)
    rows = make_edge_case_rows(*make_synthetic_corpus())
    docs = make_documents(spark, rows)
    expected = brute_force(rows, width, threshold)
    with_link_counts = group_by_jaccard(
        docs, width, float(threshold), True, block_shingles
    )
    assert (
        collect_sorted_rows(
            with_link_counts, "doc_id", "n_shingles", "component_id", "n_links"
        )
        == expected
    )
    without_link_counts = group_by_jaccard(
        docs, width, float(threshold), False, min(block_shingles, 150)
    )
    assert collect_sorted_rows(
        without_link_counts, "doc_id", "n_shingles", "component_id"
    ) == [row[:3] for row in expected]


def test_large_near_duplicate_group_needs_about_one_search_per_set(spark, monkeypatch):
    def search_spy(paths, visits, *args, search=tree_search._search):
        search_counts.append(visits.select("node", "block").distinct().count())
        return search(paths, visits, *args)

    search_counts = []
    words = generate_text(120, 0).split()
    monkeypatch.setattr(tree_search, "_search", search_spy)
    texts = (
        " ".join([*words[: i % 120], f"x{i}", *words[i % 120 + 1 :]])
        for i in range(3000)
    )
    groups = group_by_jaccard(
        make_documents(spark, enumerate(texts)), block_shingles=12_000
    )
    assert (
        collect_sorted_rows(groups, "component_id") == [(0,)] * 3000
        and sum(search_counts) < 3600
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(50, seed) for seed in range(3))
    expected = [(1, a), (2, b), (None, c), (5, None), (6, ""), (7, ""), (3, "lone")]
    duplicates = [
        (1, a),
        (3, f"{a} more"),
        (None, b),
        (None, c),
        (9, a.upper().replace("É", "é")),
    ]
    result = drop_near_duplicates(make_documents(spark, duplicates + expected))
    assert collect_sorted_rows(result) == collect_sorted_rows(
        make_documents(spark, expected)
    )


def test_empty_table(spark):
    assert group_by_jaccard(make_documents(spark, [])).count() == 0


def test_connected_components_of_long_paths_with_random_node_ids(spark, all_partitions):
    nodes = random.Random(3).sample(range(1000), 60)
    paths = nodes[:45], nodes[45:]
    edges = [
        (max(a, b), min(a, b))
        for path in paths
        for a, b in zip(path, path[1:], strict=False)
    ]
    result = connected_components(spark.createDataFrame(edges, "node long, root long"))
    assert collect_sorted_rows(result) == sorted(
        (node, min(path)) for path in paths for node in path if node > min(path)
    )


def test_candidate_blocks_are_deduplicated_across_shared_tokens(spark):
    tokens = spark.range(100).selectExpr(
        "id AS node",
        "id DIV 25 AS block",
        "90 AS size",
        "explode(sequence(1, 30)) AS token",
    )
    candidates = tree_search._find_candidate_blocks(
        tokens, tokens, ["token"], Fraction(3, 4)
    )
    assert collect_sorted_rows(candidates, "node", "block") == [
        (node, block) for node in range(100) for block in range(4)
    ]
