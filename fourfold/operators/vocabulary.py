"""Tokenize lines of text, count words and encode them as word ids.

``by`` lists grouping columns, such as a language, that split the lines into separate corpora. Each
word is then keyed by those columns together with its text.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    transform,
)

from fourfold.functions.numbers import all_not_null
from fourfold.functions.text import text_lines, tokens
from fourfold.operators.lookup import fits_broadcast, lookup_join
from fourfold.operators.numbering import add_row_numbers

# Only words that occur more often than this get a vector.
DEFAULT_FREQ_CUTOFF = 5


def split_lines(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode documents into lines, replacing ``text_col`` with ``line_no`` and ``line``."""
    lines = posexplode(text_lines(col(text_col))).alias("line_no", "line")
    return documents.select(
        *(name for name in documents.columns if name != text_col), lines
    )


def tokenize(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Return one row per token: the ``keep`` columns, position ``pos`` in the line and ``word``."""
    return lines.select(*keep, posexplode(tokens("line")).alias("pos", "word"))


def word_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each ``word`` as ``freq``. Supports streaming input."""
    return tokenize(lines, by).groupBy(*by, "word").agg(count("*").alias("freq"))


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Sort words by descending frequency, breaking ties in code point order."""
    return counts.orderBy(desc("freq"), "word")


def build_vocabulary(
    counts: DataFrame, freq_cutoff: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Assign a dense ``word_id`` to each word that occurs more than ``freq_cutoff`` times.

    Ids are ordered by descending frequency, then by word, so dropping rare words changes no other
    id. Separate corpora get consecutive id ranges.
    """
    frequent_words = counts.filter(col("freq") > freq_cutoff)
    numbered = add_row_numbers(frequent_words, [*by, desc("freq"), "word"], "word_id")
    return numbered.select(*by, "word", "word_id", "freq")


def encode_tokens(
    tokenized: DataFrame,
    vocabulary: DataFrame,
    by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add each token's ``word_id``, or null for out-of-vocabulary words.

    Word frequencies identify hot keys that would skew the shuffle. Pass the corpus ``counts`` if
    the vocabulary may be missing frequent words.
    """
    join_keys = [*by, "word"]
    key_counts = vocabulary if counts is None else counts
    return lookup_join(
        tokenized,
        vocabulary.select(*join_keys, "word_id"),
        join_keys,
        "left",
        key_counts,
        reread=True,
    )


def encode_lines(
    lines: DataFrame,
    vocabulary: DataFrame,
    line_keys: Sequence[str] = ("line_id",),
    by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Encode each line as ``token_ids``, with nulls in place of out-of-vocabulary words.

    A vocabulary that fits the broadcast budget is applied directly to each line's array, avoiding
    a shuffle. A larger one is joined to the tokens, which are then regrouped by ``line_keys``.
    """
    entries = vocabulary.filter(all_not_null(*by)).select(*by, "word", "word_id")
    if fits_broadcast(entries):
        return lines.select(
            *line_keys, _lookup_token_ids(entries, by).alias("token_ids")
        )
    tokenized = lines.select(
        *line_keys, *by, posexplode_outer(tokens("line")).alias("pos", "word")
    )
    ordered_ids_sql = (
        "sort_array(collect_list(if(pos IS NULL, NULL, struct(pos, word_id)))).word_id"
    )
    return (
        encode_tokens(tokenized, vocabulary, by, counts)
        .groupBy(*line_keys)
        .agg(expr(ordered_ids_sql).alias("token_ids"))
    )


def _lookup_token_ids(entries: DataFrame, by: Sequence[str]) -> Column:
    """Look up token ids in batches using a hash table, since Spark map lookups are linear scans."""

    def build_lookup_key(word: Column) -> Column:
        return concat_ws(" ", *by, word)

    lookup_table = entries.select(build_lookup_key(col("word")), "word_id").toArrow()

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_by_key = dict(
            zip(*(column.to_pylist() for column in lookup_table.columns), strict=True)
        )
        for lines in batches:
            words = lines.values.dictionary_encode()
            word_ids = pa.array(
                map(id_by_key.get, words.dictionary.to_pylist()), pa.int64()
            )
            yield pa.ListArray.from_arrays(lines.offsets, word_ids.take(words.indices))

    words = tokens(coalesce("line", lit("")))
    token_ids = arrow_udf(look_up, "array<bigint>")(
        transform(words, build_lookup_key) if by else words
    )
    # Make the result non-nullable, or Spark would evaluate the UDF again to filter out nulls.
    return coalesce(token_ids, array())
