"""Parsers for the three delimited text feeds.

Each parser takes a batch or streaming DataFrame of ``file_name`` and ``line``, and adds the typed
columns and ``reason``: null if valid, else the first failed check (``name``, ``width``, ``number``).
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    regexp_extract,
    size,
    split,
    struct,
    when,
)

from fourfold.execution import cached
from fourfold.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_decimal,
    parse_integer,
)
from fourfold.sources.commits import Table
from fourfold.sources.sensor_layout import FEATURES, FIELDS
from fourfold.sources.tables import load_or_build_table

REJECTION_REASONS = ("name", "width", "number")
QUARANTINE = Table("quarantine", "file_name string, line string, reason string")

_SUBJECT_FILE_PATTERN = r"subject([0-9]{1,9})\.dat\z"


class BadLinesError(ValueError):
    """Raised in strict mode when the input contains invalid lines."""


def parse_observations(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Parse ``group,value`` lines, keeping the group verbatim and ignoring extra fields."""
    fields = col("fields")
    parsed_df = _split_fields(lines, separator, limit=3).withColumns(
        {"grp": get(fields, 0), "value": parse_decimal(get(fields, 1))}
    )
    reason = when(size(fields) < 2, "width").when(isnull("value"), "number")
    return _with_rejection_reason(parsed_df, reason)


def parse_ratings(lines: DataFrame, separator: str = "::") -> DataFrame:
    """Parse ``user::item::score`` lines, ignoring extra fields such as a timestamp."""
    fields = col("fields")
    parsed_df = _split_fields(lines, separator, limit=4).withColumns(
        {
            "user_id": parse_integer(get(fields, 0)),
            "item_id": parse_integer(get(fields, 1)),
            "score": parse_decimal(get(fields, 2)),
        }
    )
    has_invalid_number = isnull("user_id") | isnull("item_id") | isnull("score")
    reason = when(size(fields) < 3, "width").when(has_invalid_number, "number")
    return _with_rejection_reason(parsed_df, reason)


def parse_sensor_logs(lines: DataFrame) -> DataFrame:
    """Parse lines of 54 space-separated fields from files named ``*subject<number>.dat``.

    Only the activity and the 31 features are validated. ``NaN`` feature values become null.
    """
    field_patterns = {
        "activity": INTEGER_PATTERN,
        **dict.fromkeys(FEATURES, f"(?:NaN|{DECIMAL_PATTERN})"),
    }
    line_pattern = (
        "^" + " ".join(field_patterns.get(field, "[^ ]*+") for field in FIELDS) + r"\z"
    )
    subject = regexp_extract("file_name", _SUBJECT_FILE_PATTERN, 1).try_cast("bigint")
    parsed_df = (
        _split_fields(lines, " ", limit=len(FIELDS) + 1)
        .withColumn("subject", subject)
        .selectExpr(
            "*",
            f"try_cast(get(fields, {FIELDS.index('activity')}) AS int) AS activity",
            *(
                f"nanvl(try_cast(get(fields, {FIELDS.index(name)}) AS double), NULL) AS {name}"
                for name in FEATURES
            ),
        )
    )
    has_overflow = expr(
        f"double('inf') IN ({', '.join(f'abs({name})' for name in FEATURES)})"
    )
    reason = (
        when(isnull("subject"), "name")
        .when(size("fields") != len(FIELDS), "width")
        .when(
            ~col("line").rlike(line_pattern) | isnull("activity") | has_overflow,
            "number",
        )
    )
    return _with_rejection_reason(parsed_df, reason)


PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "observation": parse_observations,
    "rating": parse_ratings,
    "sensor": parse_sensor_logs,
}


def _split_fields(lines: DataFrame, separator: str, limit: int) -> DataFrame:
    fields = split("line", re.escape(separator), limit)
    return lines.select("file_name", "line", fields.alias("fields"))


def _with_rejection_reason(parsed_df: DataFrame, reason: Column) -> DataFrame:
    """Emit the typed columns and ``reason`` through a generator to block predicate pushdown.

    A pushed-down filter would re-split the line for every field it references, and Spark would
    infer one constraint for each subset of those fields.
    """
    value_cols = parsed_df.drop("file_name", "line", "fields").columns
    return parsed_df.select(
        "file_name", "line", inline(array(struct(*value_cols, reason.alias("reason"))))
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows parsed from valid lines."""
    return parsed_df.filter(isnull("reason")).drop("line", "reason")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their file name and rejection reason."""
    return parsed_df.filter(isnotnull("reason")).select("file_name", "line", "reason")


@contextmanager
def split_valid_and_rejected(
    parsed_df: DataFrame,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid and rejected rows of a batch, cached so the text is read only once."""
    pruned_df = parsed_df.withColumn("line", when(isnotnull("reason"), col("line")))
    with cached(pruned_df):
        yield get_valid_rows(pruned_df), get_rejected_rows(pruned_df)


def quarantine_bad_lines(
    parsed_df: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write invalid lines to a quarantine table and return the valid rows.

    Nothing is cached, so each action on the result re-reads the text. With ``strict``, any invalid
    line raises ``BadLinesError`` after the quarantine table is written.
    """
    quarantine_df = load_or_build_table(
        parsed_df.sparkSession, quarantine_path, lambda: get_rejected_rows(parsed_df)
    )
    if strict and (sample_row := quarantine_df.first()):
        raise BadLinesError(
            f"{quarantine_df.count()} bad line(s), such as one with a bad {sample_row.reason} in "
            f"{sample_row.file_name}. They are listed in {quarantine_path}."
        )
    return get_valid_rows(parsed_df)
