"""Near-duplicate vector detection using learned binary codes, multi-index hashing and exact reranking.

Only the codes are shuffled into the hash tables. A full vector is joined in only for buckets where
its code has a candidate match. Each pair is processed in the first table where its keys collide,
and oversized buckets are split into tiles, so task size is bounded and no candidate is dropped.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fourfold.execution import create_small_df, materialize_parquet
from fourfold.llm.arrays import (
    list_array,
    unpack_list_array,
    concat_ranges,
    run_bounds,
    slice_by_size,
)
from fourfold.llm.binary_codes import (
    BinaryCoder,
    fit_coder,
    hamming_distance,
    l2_normalise,
)
from fourfold.llm.components import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_links,
)
from fourfold.operators.lookup import lookup_join, salted_join

TILE_ROWS = 512
_BUCKET_ROWS = 8
# Maximum number of array elements per side in one batch of pairwise comparisons.
_MAX_SLICE_CELLS = 1 << 21
_BOTH, _LEFT, _RIGHT = range(3)


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_rows: int = 8192,
    tile_rows: int = TILE_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Group (``vec_id``, ``embedding``) rows by approximate cosine similarity search at ``threshold``.

    Returns, for each input row, ``vec_id``, ``n_links`` (number of other rows directly linked),
    ``component_id`` (minimum id in the connected component) and ``kept``. Pairs below the threshold
    are never linked. The codes are trained on at most ``sample_rows`` vectors and sized to achieve
    the target ``recall`` for pairs exactly at the threshold. Identical vectors are always linked.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked and each produce an output
    row. ``component_id`` is null only if all ids in the component are null. Empty input returns no
    rows. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    vectors = embeddings.select(col("vec_id").cast("long"), "embedding")
    hashed = materialize_parquet(
        vectors.withColumn("digest", _embedding_digest("embedding")), "vectors"
    )
    distinct = hashed.filter(isnotnull("digest")).groupBy("digest")
    distinct = distinct.agg(
        F.min("vec_id").alias("first"),
        F.count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    nodes = materialize_parquet(
        distinct.withColumn("node", monotonically_increasing_id()), "vector-nodes"
    )

    summaries = [create_small_df(embeddings.sparkSession, [], LINK_SUMMARY_SCHEMA)]
    for dim, count in (
        nodes.groupBy(size("embedding")).count().filter("count > 1").collect()
    ):
        same_dim_nodes = nodes.filter(size("embedding") == dim)
        sample = (
            same_dim_nodes.orderBy("digest")
            .limit(sample_rows)
            .select("embedding")
            .toArrow()
        )
        key_bits = min(30, max(8, round(math.log2(count / _BUCKET_ROWS))))
        coder = fit_coder(
            _to_unit_vectors(sample["embedding"]), key_bits, threshold, recall, seed
        )
        summaries.append(_search(same_dim_nodes, coder, threshold, tile_rows))

    components = assign_components(
        nodes.drop("embedding"), reduce(DataFrame.union, summaries)
    )
    joined = salted_join(hashed.drop("embedding"), components, ["digest"], "left")
    return joined.selectExpr(
        "vec_id",
        "coalesce(links + copies - 1, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "vec_id <=> coalesce(leader, vec_id) AS kept",
    )


def _embedding_digest(embedding_col: str) -> Column:
    """Return a 128-bit digest of each finite, nonzero vector, and null otherwise."""

    def compute_digests(vectors: pa.Array) -> pa.Array:
        bounds, values = unpack_list_array(vectors)
        arrays = np.split(values, bounds[1:])[:-1]
        validated = (
            vec if vec.any() and np.isfinite(vec).all() else None for vec in arrays
        )
        digests = [
            None if vec is None else xxhash.xxh3_128_digest(vec) for vec in validated
        ]
        return pa.array(digests, pa.binary())

    return arrow_udf(compute_digests, "binary")(embedding_col)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_list_array(lists)[1].reshape(len(lists), -1)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return l2_normalise(_to_matrix(vectors))


def _search(
    nodes: DataFrame, coder: BinaryCoder, threshold: float, tile_rows: int
) -> DataFrame:
    """Return link summaries for distinct vectors of the same dimension."""

    def encode(vectors: pa.Array) -> pa.Array:
        keys = coder.keys(_to_unit_vectors(vectors))
        return list_array(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())

    def filter_candidates(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        has_candidate = np.zeros(len(tiles), bool)
        for left, right in _iter_candidate_pairs(tiles, coder.radius):
            has_candidate[left] = has_candidate[right] = True
        yield from tiles.filter(has_candidate).to_batches()

    def rerank(tiles: pa.Table) -> Iterator[pa.RecordBatch]:
        unit_vectors = _to_unit_vectors(tiles["embedding"])
        node_ids = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        for left, right in _iter_candidate_pairs(tiles, coder.radius):
            slices = slice_by_size(
                np.full(len(left), unit_vectors.shape[1]), _MAX_SLICE_CELLS
            )
            cosines = [
                np.einsum("ij,ij->i", unit_vectors[left[s]], unit_vectors[right[s]])
                for s in slices
            ]
            is_similar = np.concatenate(cosines) >= threshold
            yield summarise_links(node_ids, copies, left[is_similar], right[is_similar])

    code = arrow_udf(encode, "array<int>")("embedding").alias("code")
    tiles = _assign_tiles(
        materialize_parquet(nodes.select("node", code), "vector-codes"), tile_rows
    )
    candidates = _map_tiles(tiles, filter_candidates, tiles.schema)
    with_vectors = candidates.join(nodes.select("node", "copies", "embedding"), "node")
    return _map_tiles(with_vectors, rerank, LINK_SUMMARY_SCHEMA)


def _assign_tiles(codes: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each code to its bucket in every hash table. Large buckets are split into slices, with
    one tile per pair of slices; ``side`` indicates which slice of the pair a code belongs to.
    """
    entries = codes.select("node", "code", posexplode("code").alias("table", "key"))
    large_buckets = entries.groupBy("table", "key").agg(F.count("*").alias("freq"))
    large_buckets = materialize_parquet(
        large_buckets.filter(col("freq") > tile_rows), "large-buckets"
    )
    num_slices = ceil(coalesce("freq", lit(1)) / tile_rows)
    slice_id = pmod(xxhash64("node"), num_slices)
    other_id = col("other")
    with_freq = lookup_join(
        entries, large_buckets, ["table", "key"], "left", usage=large_buckets
    )
    return with_freq.withColumn(
        "other", explode(sequence(lit(0), num_slices - 1))
    ).select(
        "node",
        "code",
        "table",
        xxhash64(
            "table", "key", least(slice_id, other_id), greatest(slice_id, other_id)
        ).alias("tile"),
        when(slice_id == other_id, _BOTH)
        .when(slice_id < other_id, _LEFT)
        .otherwise(_RIGHT)
        .alias("side"),
    )


def _map_tiles(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete tiles, sorted by tile and side."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            if last_tile_start := run_bounds(table["tile"].to_numpy())[-2]:
                yield from func(table.slice(0, last_tile_start))
            buffered = table.slice(last_tile_start).to_batches()
        if buffered:
            yield from func(pa.Table.from_batches(buffered))

    return (
        df.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, schema)
    )


def _iter_candidate_pairs(
    tiles: pa.Table, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-tile row pairs within the Hamming radius that did not collide in an earlier table."""
    codes, table_ids, sides = _to_matrix(tiles["code"]), *map(
        np.asarray, tiles.select(["table", "side"])
    )
    bounds = run_bounds(tiles["tile"].to_numpy())
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    right_counts = np.repeat(
        np.add.reduceat(sides == _RIGHT, bounds[:-1]), np.diff(bounds)
    )
    row_indices = np.arange(len(tiles))
    pair_counts = np.choose(sides, [tile_ends - row_indices - 1, right_counts, 0])
    for chunk in slice_by_size(pair_counts * codes.shape[1], 4 * _MAX_SLICE_CELLS):
        left = np.repeat(row_indices[chunk], pair_counts[chunk])
        right = concat_ranges((tile_ends - pair_counts)[chunk], pair_counts[chunk])
        for table_id in range(table_ids.max()):
            is_new = (codes[left, table_id] != codes[right, table_id]) | (
                table_ids[left] <= table_id
            )
            left, right = left[is_new], right[is_new]
        within_radius = hamming_distance(codes[left], codes[right]) <= radius
        if within_radius.any():
            yield left[within_radius], right[within_radius]
