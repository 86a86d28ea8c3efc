"""JVM-only prefilter that drops most unmatched rows before a join shuffles them.

Uses a blocked Bloom filter (Putze et al., 2007) stored as a table of 64-bit words. Each hash sets
a few bits in a single word, so a membership test takes one lookup in a broadcast table.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, call_function, col, lit, pmod

from fourfold.operators.lookup import get_broadcast_threshold, fixed_width_bytes

_HASHES_PER_WORD = 6
_PROBES = 3


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``df`` whose 64-bit hash ``key`` may be in the materialized ``keys_df``.

    There are no false negatives, and the false positive rate is about 2%. The filter size is capped
    at the broadcast threshold; once it reaches the cap, the false positive rate rises.
    """
    max_words = get_broadcast_threshold(df.sparkSession) // fixed_width_bytes(1, 2)
    num_words = max(1, min(keys_df.count() // _HASHES_PER_WORD, max_words))
    word_index = pmod(key, lit(num_words))
    bit_positions = (pmod(F.hash(key, lit(probe)), lit(64)) for probe in range(_PROBES))
    single_bits = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), single_bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
