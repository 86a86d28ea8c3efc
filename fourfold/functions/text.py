"""Column expressions for splitting text into lines and tokens."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)


def tokens(line: str | Column) -> Column:
    """Lowercase a line and tokenize it on Unicode whitespace. Punctuation stays attached."""
    return regexp_extract_all(lower(line), lit(r"\P{IsWhite_Space}+"), 0)


def text_lines(text: Column) -> Column:
    """Split text into lines as the text file reader would. Return null for empty text.

    Lines end at LF, CRLF or a lone CR. A trailing line break does not add an empty line.
    """
    body = regexp_replace(text, r"(?:\r\n|\r|\n)\z", "")
    return when(text != "", split(body, r"\r\n|\r|\n"))
