"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002), compared exactly in tiles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderlake.llm.batches import Batches, map_batches, map_texts
from orderlake.llm.corpus import (
    to_keyed_records,
    row_key,
    sanitize_text,
    exclude_by_key,
)
from orderlake.operators.components import connected_components
from orderlake.operators.joins import join_aggregate
from orderlake.sources.scratch import materialize

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
TILE_SIZE = 16_384
POOL_SIZE = 16_384
# Pooling multiplies the shuffle volume, so it is only used when the corpus would fill more than this many pools.
MIN_POOLS = 32
# Hashes or comparisons per NumPy call, sized to fit in the CPU cache.
_COMPARISON_CHUNK_SIZE = 1 << 16


def simhash_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if the Hamming distance between their fingerprints is at most ``radius``.
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Duplicate rows are preserved. Rows with null ids still form links, but
    ``component_id`` is null only if every id in the component is null. Other columns are ignored, and empty
    input returns no rows.
    """
    members = _assign_components(documents, shingle_words, radius)
    component_ids = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return join_aggregate(members, component_ids, "component").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one full row per ``simhash_groups`` component: the one with the smallest id, nulls last."""
    members = _assign_components(documents, shingle_words, radius)
    canonical = members.groupBy("component").agg(
        F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("head")
    )
    key_counts = (
        join_aggregate(members, canonical, "component")
        .groupBy("key", expr("key = head AS is_head"))
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT is_head OR count > 1"))
    unique_rows = exclude_by_key(documents, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.filter("is_head")
    if repeated_canonical_keys.isEmpty():
        return unique_rows
    # Rows with the same id and text share a key and are excluded together, so restore one per canonical key.
    restored_rows = (
        to_keyed_records(documents)
        .join(repeated_canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
    )
    return unique_rows.union(restored_rows.select("record.*"))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated
    as one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _COMPARISON_CHUNK_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + _COMPARISON_CHUNK_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint32)
        )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` that form the same connected components as all pairs within ``radius`` bits.

    Distinct fingerprints with the same popcount are packed into tiles of about ``tile_size``. Two tiles are
    compared exhaustively, unless their popcounts differ by more than the radius, which rules out any match.
    Each tile pair yields a spanning forest, so a dense cluster's edge count is proportional to its size.

    Tiling alone would be quadratic, so a large corpus is first bucketed into overlapping candidate pools (see
    ``pool_masks``) and tiled within each. Neither ``tile_size`` nor ``pool_size`` affects connectivity.
    """
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    masks = pool_masks(distinct.count(), radius, pool_size)
    pools = array(
        *(xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    pooled = distinct.select(
        "fingerprint",
        explode(pools).alias("pool"),
        bit_count("fingerprint").alias("ones"),
    )
    tile_counts = materialize(
        pooled.groupBy("pool", "ones").agg(
            ceil(F.count("*") / tile_size).alias("tiles")
        )
    )
    tiles = materialize(
        pooled.join(tile_counts, ["pool", "ones"])
        .groupBy("pool", "ones", pmod(xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(collect_list("fingerprint").alias("left"))
    )

    left_keys = ["pool", "ones", "tile"]
    right_keys = ["pool", "other_ones", "other_tile"]
    first_right_tile = when(col("ones") == col("other_ones"), col("tile")).otherwise(0)
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_pairs = (
        tiles.select(
            *left_keys,
            explode(sequence("ones", col("ones") + radius)).alias("other_ones"),
        )
        .join(tile_counts.toDF("pool", "other_ones", "tiles"), ["pool", "other_ones"])
        .withColumn("other_tile", explode(sequence(first_right_tile, col("tiles") - 1)))
        # Tiles small enough to be broadcast would otherwise all be compared in one task.
        .repartition(n_partitions, *left_keys, *right_keys[1:])
        .join(tiles, left_keys)
        .join(tiles.toDF(*right_keys, "right"), right_keys)
    )

    def compare_tiles(batches: Batches) -> Batches:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                endpoints = _spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                yield pa.record_batch(endpoints, ["a", "b"])

    return map_batches(
        tile_pairs.select("left", "right"), compare_tiles, "a bigint, b bigint"
    )


def pool_masks(count: int, radius: int, pool_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` bits are equal under at least one.

    Of ``radius + k`` disjoint bit blocks, at least ``k`` must match. The blocks are chosen to minimize
    comparisons for ``count`` fingerprints, without making pools much smaller than ``pool_size``. A corpus
    that fills at most ``MIN_POOLS`` pools gets a single zero mask, which puts everything in one pool.
    """
    if not 0 <= radius < 63:
        raise ValueError("the radius must be from 0 to 62")
    if count <= MIN_POOLS * pool_size:
        return [0]

    def estimate_cost(layout: tuple[int, int]) -> int:
        """Estimate the cost per fingerprint, counting each shuffled copy as ``pool_size`` comparisons."""
        n_equal, width = layout
        return math.comb(radius + n_equal, n_equal) * (
            pool_size + max(count >> n_equal * width, pool_size)
        )

    layouts = (
        (n_equal, width)
        for n_equal in range(1, 5)
        for width in range(1, 63 // (radius + n_equal) + 1)
    )
    n_equal, width = min([(0, 0), *layouts], key=estimate_cost)
    block_masks = [
        (1 << width) - 1 << width * block for block in range(radius + n_equal)
    ]
    return [sum(subset) for subset in combinations(block_masks, n_equal)]


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and connected ``component`` label."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_texts(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    hashed = materialize(
        map_texts(
            documents.select(row_key(), sanitize_text()),
            hash_texts,
            "fingerprint bigint",
        )
    )
    labels = materialize(
        connected_components(find_near_duplicate_edges(hashed, radius))
    ).toDF("fingerprint", "component")
    return hashed.join(labels, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> list[np.ndarray]:
    """Run union-find over two tiles and return an edge from each non-root fingerprint to its root."""
    is_same_tile = np.array_equal(left, right)
    nodes = left if is_same_tile else np.concatenate([left, right])
    roots = np.arange(len(nodes))
    for a, b in _find_pairs_within_radius(nodes.view(np.uint64), len(left), radius):
        while (needs_union := roots[a] != roots[b]).any():
            a = roots[a[needs_union]]
            b = roots[b[needs_union]]
            roots[np.maximum(a, b)] = np.minimum(a, b)
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]


def _find_pairs_within_radius(
    nodes: np.ndarray, split: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of node pairs within ``radius`` bits, comparing ``nodes[:split]`` with ``nodes[split:]``.

    If ``nodes[split:]`` is empty, the nodes are compared with each other.
    """
    chunk_rows = max(1, _COMPARISON_CHUNK_SIZE // (len(nodes) - split or split))
    for row_start in range(0, split, chunk_rows):
        col_start = row_start if split == len(nodes) else split
        distances = np.bitwise_count(
            nodes[row_start : min(row_start + chunk_rows, split), None]
            ^ nodes[col_start:]
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), len(nodes) - col_start
            )
            yield rows + row_start, columns + col_start
