"""Synthetic documents and helpers for testing the corpus operators."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fourfold.execution import create_small_df

# Internal and output column names of the operators that could collide with input columns.
CONFLICTING_COLUMNS = (
    "best blob count digest holder host kept n_hit n_links n_tokens node path piece_ids row "
    "row_key score size spans start verdict words _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  spaces,\ttabs \n and a trailing one ",
    "no\u00a0 break\u2003 em\u3000 wide\u0085 next \x1c sep \x00 nul",
    "Ünïcödé ΣΟΦΟΣ İstanbul ǅ 😀😀 中文没有空格 ﬁ ①",
    "it's a <|endoftext|> mark<|endoftext|>, <s> 12345 o'clock 's",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit(f"own {name}")
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, list(rows), "doc_id long, text string")
    )


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Enumerate ``texts`` and the edge cases, then add a duplicate row, a reused id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, texts[0]),
        (None, None),
    ]


def generate_text(words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ji ko lu me na po qui ré sa to".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def find_reachable_nodes(adjacency: Sequence[set[Hashable]], start: int) -> set:
    visited, stack = {start}, [start]
    while stack:
        unvisited = adjacency[stack.pop()] - visited
        visited |= unvisited
        stack.extend(unvisited)
    return visited
