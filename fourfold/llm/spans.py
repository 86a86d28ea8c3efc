"""Column expressions over arrays of spans: structs with a zero-based ``start`` and exclusive
``end``. Apart from sorting, all run in time linear in the text length and number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    concat_ws,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

_BLOCK_BITS = 7


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps in ``0..length`` before, between and after the spans.

    Overlapping or adjacent spans are treated as one. The first and last gaps may be empty.
    """
    starts = array_prepend(sort_array(spans["end"]), 0)
    ends = array_append(sort_array(spans["start"]), length)
    gaps = zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))
    return F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans))
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""

    def invert_gaps(gaps: Column) -> Column:
        count = size(gaps) - 1
        return zip_with(
            F.slice(gaps, 1, count),
            F.slice(gaps, 2, count),
            lambda a, b: struct(a["end"].alias("start"), b["start"].alias("end")),
        )

    return _let(span_gaps(spans, lit(0)), invert_gaps)


def covered_length(disjoint_spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        disjoint_spans, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def redacted(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each contiguous range of code points covered by ``spans`` with one placeholder.

    Spark locates a code point by scanning from the start of the string, so the text is first split
    into short blocks.
    """

    def extract_gap_text(blocks: Column, gap: Column) -> Column:
        first, last = (
            shiftright(gap[field], _BLOCK_BITS) for field in ("start", "end")
        )
        block_text = concat_ws("", F.slice(blocks, first + 1, last - first + 1))
        return block_text.substr(
            gap["start"] % (1 << _BLOCK_BITS) + 1, gap["end"] - gap["start"]
        )

    def build_redacted_text(blocks: Column) -> Column:
        gap_texts = transform(
            span_gaps(spans, F.length(text)), lambda gap: extract_gap_text(blocks, gap)
        )
        return array_join(gap_texts, placeholder)

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{1 << _BLOCK_BITS}}}"), 0)
    return when(size(spans) > 0, _let(blocks, build_redacted_text)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    parts = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(parts, ",")
