"""Detect benchmark contamination with a prefix-filtered set similarity join, entirely in the JVM.

Each window of a benchmark item is a set of shingles with their offsets. A document span that
contains enough of them must contain one of the window's rarest shingles, called its prefix.
Documents are therefore joined on prefix shingles only. Each match determines a candidate window
position; out-of-bounds candidates are dropped and the rest are verified word by word.

The corpus is never shuffled. The benchmark is broadcast, in blocks if its estimated size is large.
"""

import math
import string
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from fourfold.execution import materialize_parquet
from fourfold.llm.documents import (
    select_id_and_text,
    pack_rows_with_key,
    row_key,
    text_or_empty,
)
from fourfold.llm.spans import covered_length, merge_spans
from fourfold.operators.lookup import get_broadcast_threshold, lookup_join

# Words are delimited by ASCII control characters, spaces and punctuation.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_INDEX_ROW_BYTES = 128


def _extract_words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words")


def _normalised_phrase(start: Column, length: Column) -> Column:
    """Join a slice of ``words`` with spaces, lowercasing ASCII letters only."""
    phrase = concat_ws(" ", F.slice("words", start + 1, length))
    return translate(phrase, string.ascii_uppercase, string.ascii_lowercase)


def _shingle_hash(start: Column, width: int) -> Column:
    """Hash ``width`` consecutive words. Spark's fast ``lower`` also lowercases non-ASCII letters,
    which is safe because it can only add candidates.
    """
    return xxhash64(
        lower(concat_ws(" ", *(get("words", start + k) for k in range(width))))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 3,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return each document's ``doc_id``, ``row_key``, ``n_words`` and benchmark overlap.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is ``window`` consecutive words
    of an item, or the whole item if it is shorter. It matches a document span of the same length
    that contains at least the fraction ``min_containment`` of its shingles at the same offsets; 1
    requires all words to match. In the result, ``spans`` holds the matched word ranges, ``n_hit``
    the number of words they cover, and ``item_ids`` the sorted ids of the matched items.

    Null and empty texts have no words, so such items produce no windows. An item with a null id
    still matches but is omitted from ``item_ids``. Null document ids are kept, and rows are
    deduplicated by id and text. An empty benchmark matches nothing. Other columns are ignored.
    """
    if not (0 < shingle <= window and 0 < min_containment <= 1):
        raise ValueError(
            "A shingle must fit a window, and containment must be in (0, 1]."
        )
    threshold = Fraction(str(min_containment))
    windows = materialize_parquet(
        _build_benchmark_windows(benchmark, window, shingle, threshold),
        "benchmark-windows",
    )
    prefix_size = F.col("size") - F.col("needed") + 1
    index_bytes, widths = windows.agg(
        F.sum(F.col("size") * _INDEX_ROW_BYTES + prefix_size * octet_length("phrase")),
        collect_set("width"),
    ).first()
    n_blocks = math.ceil(
        (index_bytes or 1) / max(get_broadcast_threshold(docs.sparkSession), 1 << 16)
    )

    doc_shingles = _places(select_id_and_text(docs), sorted(widths) or [shingle])
    block_id = pmod(xxhash64("item_id", "phrase"), lit(n_blocks))
    indexes = (
        _build_prefix_index(windows.filter(block_id == b), doc_shingles, shingle)
        for b in range(n_blocks)
    )
    candidates = reduce(
        DataFrame.union,
        (_find_candidate_windows(doc_shingles, index) for index in indexes),
    )
    # Verifying inside the aggregate keeps the generated per-word code small enough to compile.
    hits = collect_set(when(_is_contained(), struct("start", "end", "item_ids")))
    doc_hits = candidates.groupBy("doc_id", "row_key", "n_words").agg(
        hits.alias("hits")
    )
    return (
        doc_hits.withColumn("spans", merge_spans(F.col("hits")))
        .withColumn("n_hit", covered_length(F.col("spans")))
        .withColumn("item_ids", sort_array(array_distinct(flatten("hits.item_ids"))))
        .drop("hits")
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, shingle_width: int, threshold: Fraction
) -> DataFrame:
    """Build item windows with their shingle count (``size``) and required matches (``needed``)."""
    items = benchmark.select("item_id", _extract_words()).filter(size("words") > 0)
    length = least(size("words"), lit(window))
    starts = items.withColumn(
        "start", explode(sequence(lit(0), size("words") - length))
    )
    return (
        starts.select(
            "item_id",
            _normalised_phrase(F.col("start"), length).alias("phrase"),
            length.alias("length"),
            least(length, lit(shingle_width)).alias("width"),
        )
        .withColumn("size", F.col("length") - F.col("width") + 1)
        .withColumn(
            "needed", ceil(F.col("size") * threshold.numerator / threshold.denominator)
        )
        .distinct()
    )


def _places(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into one row per shingle, retaining documents with no words.

    Each row references its document's full word array, so the result must not be shuffled.
    """
    doc_words = docs.select("doc_id", row_key(), _extract_words())
    positions = doc_words.select(
        "*", posexplode_outer("words").alias("place", "word")
    ).drop("word")
    shingles = [_shingle_hash(F.col("place"), width) for width in widths]
    if len(shingles) == 1:
        return positions.withColumn("shingle", shingles[0])
    return positions.withColumn("shingle", explode(array(*shingles)))


def _build_prefix_index(
    windows: DataFrame, doc_shingles: DataFrame, shingle_width: int
) -> DataFrame:
    """Index each distinct window by its rarest shingles in the corpus, with their offsets."""
    window_cols = ["phrase", "length", "width", "size", "needed"]
    distinct_windows = windows.groupBy(window_cols).agg(
        collect_set("item_id").alias("item_ids")
    )
    window_shingles = (
        distinct_windows.withColumn("words", split("phrase", " "))
        .withColumn("offset", explode(sequence(lit(0), F.col("size") - 1)))
        .withColumn("shingle", _shingle_hash(F.col("offset"), shingle_width))
    )
    shingle_keys = broadcast(window_shingles.select("shingle").distinct())
    counts = (
        doc_shingles.select("shingle")
        .join(shingle_keys, "shingle")
        .groupBy("shingle")
        .count()
    )
    by_frequency = sort_array(collect_list(struct("count", "shingle", "offset")))
    prefix = F.slice(by_frequency, 1, (F.col("size") - F.col("needed") + 1).cast("int"))
    by_window = window_shingles.join(counts, "shingle", "left").groupBy(
        *window_cols, "item_ids"
    )
    index = by_window.agg(prefix.alias("prefix")).select(
        *window_cols, "item_ids", inline("prefix")
    )
    # Shingles absent from the corpus have a null count: they sort first but can never match.
    return materialize_parquet(
        index.filter(isnotnull("count")).drop("count"), "prefix-index"
    )


def _find_candidate_windows(doc_shingles: DataFrame, index: DataFrame) -> DataFrame:
    """Return candidate windows with the aligned text in ``found``, keeping every document."""
    start = F.col("place") - F.col("offset")
    length = F.col("length")
    in_bounds = (start >= 0) & (start + length <= size("words"))
    prefixes = broadcast(index.withColumnRenamed("shingle", "prefix"))
    joined = doc_shingles.join(
        prefixes, (F.col("shingle") == F.col("prefix")) & in_bounds, "left"
    )
    span_cols = {
        "start": start,
        "end": start + length,
        "found": _normalised_phrase(start, length),
    }
    return (
        joined.filter(isnotnull("prefix") | (coalesce("place", lit(0)) == 0))
        .withColumns({"n_words": size("words").cast("long"), **span_cols})
        .drop("words")
    )


def _is_contained() -> Column:
    """Check whether ``found`` matches at least ``needed`` of the window's shingles by position."""

    def shingle_matches(pos: Column) -> Column:
        actual, expected = (
            F.slice(split(col, " "), pos, "width") for col in ("found", "phrase")
        )
        return actual == expected

    n_matches = size(F.filter(sequence(lit(1), "size"), shingle_matches))
    is_exact_match = F.col("found") == F.col("phrase")
    return is_exact_match | (
        (F.col("needed") < F.col("size")) & (n_matches >= F.col("needed"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, **options).filter("n_hit > 0")
    hit_counts = materialize_parquet(
        contaminated.select("row_key", "n_hit"), "contaminated"
    )
    joined = lookup_join(
        pack_rows_with_key(docs), hit_counts, ["row_key"], "left", reread=True
    )
    return joined.filter(isnull("n_hit")).select("row.*")
