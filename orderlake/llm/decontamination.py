"""Detect benchmark contamination in training documents using spaced seeds, which tolerate word substitutions."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_count,
    bit_get,
    bit_or,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from orderlake.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    lengths_to_offsets,
)
from orderlake.llm.corpus import row_key, sanitize_text, exclude_by_key
from orderlake.sources.scratch import materialize

_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Cap the Bloom filter at this many 64-bit blocks (32 MB), regardless of benchmark size.
MAX_SIEVE_CELLS = 1 << 22
# Offsets of the four 6-bit fields of a seed that select which bits to set in its block.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)
# A hit is compared with every context of its seed, up to this limit. Seeds with more contexts are
# treated as skewed join keys and split by their surrounding words.
MAX_CONTEXTS = 64


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    A mask hashes the words at ``#`` positions and ignores those at ``.`` positions. The masks must be lossless:
    for any substitutions in a window, at least one mask placement avoids them all (Kucherov et al., 2005).
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("###.####", "####.#..##", "##.#..###.#")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )
        if self.lead + self.window > 63:
            raise ValueError("the window is too long for these masks")

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))

    def proofs(self, mask: str) -> list[int]:
        """Return bitmasks of the minimal sets of word positions around a seed that confirm an overlap if they match."""
        seed_positions = {self.lead + offset for offset in _get_mask_offsets(mask)}
        short_item_limits = dict.fromkeys(
            range(len(mask), self.window - self.substitutions), 0
        )
        bitmasks = set()
        for length, substitutions in {
            self.window: self.substitutions,
            **short_item_limits,
        }.items():
            for start in range(self.lead + len(mask) - length, self.lead + 1):
                span = set(range(start, start + length))
                for mismatches in combinations(span - seed_positions, substitutions):
                    bitmasks.add(
                        sum(1 << position for position in span.difference(mismatches))
                    )
        return sorted(bitmasks)


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping document ``key`` and ``item_id``, with its ``first_word`` and ``last_word``.

    Words are alphanumeric runs, compared case-insensitively and indexed from 0. Every position in both inputs is
    hashed with each mask, the hashes are joined, and each hit is verified by comparing its surrounding words.
    A size-bounded broadcast Bloom filter drops nearly all hashes absent from the benchmark before the join.

    An item too short to fill a window must match in full. An item shorter than every mask (8 words by default) is
    considered too generic and never matches. If several items match the same window, only the smallest id is reported.
    """
    items_df = benchmark.select(col("item_id").alias("key"), sanitize_text())
    min_matches = least("n_words", lit(seeds.window - seeds.substitutions))
    contexts_df = materialize(
        _extract_seeds(items_df, seeds)
        .groupBy(
            "seed", "mask", col("around").alias("expected"), min_matches.alias("needed")
        )
        .agg(F.min("key").alias("item_id"))
    )
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(contexts_df)
    )
    hits_df = _join_benchmark_contexts(
        _extract_seeds(
            documents.select(row_key(), sanitize_text()), seeds, bloom_filter
        ),
        contexts_df,
        seeds,
    )

    window_bitmasks = [
        (1 << seeds.window) - 1 << shift for shift in range(seeds.lead + 1)
    ]
    base_position = col("position") - seeds.lead - 1
    first_word = base_position + F.length(F.bin(col("found").bitwiseAND(-col("found"))))
    last_word = base_position + F.length(F.bin("found"))
    return (
        hits_df.withColumn("equal", _word_match_bitmask(seeds))
        .select("*", posexplode(lit(window_bitmasks)).alias("shift", "window"))
        .withColumn("found", col("equal").bitwiseAND(col("window")))
        .filter(bit_count("found") >= col("needed"))
        .groupBy("key", col("position") + col("shift"))
        .agg(
            _min_by_item_id(first_word).alias("start"),
            _min_by_item_id(-last_word).alias("end"),
        )
        .groupBy("key", col("start.item_id").alias("item_id"))
        .agg(
            F.min("start.value").alias("first_word"),
            F.max(-col("end.value")).alias("last_word"),
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the overlap count ``n_items`` for every row; see ``benchmark_overlaps``.

    Null and empty texts on either side never match, and an empty benchmark flags nothing. Duplicate rows and ids
    are each evaluated on their own text. Other columns are ignored, and empty input produces empty output.
    """
    counts_df = benchmark_overlaps(documents, benchmark, seeds).groupBy("key").count()
    return (
        documents.select(row_key())
        .join(counts_df, "key", "left")
        .selectExpr(
            "key.doc_id",
            "count IS NOT NULL AS contaminated",
            "coalesce(count, 0) AS n_items",
        )
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents that ``flag_contaminated`` would flag, preserving all columns."""
    return exclude_by_key(
        documents,
        materialize(
            benchmark_overlaps(documents, benchmark, seeds).select("key").distinct()
        ),
    )


def _join_benchmark_contexts(
    hits_df: DataFrame, contexts_df: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join each hit to the benchmark contexts of its seed, limiting fan-out on skewed seeds.

    A boilerplate phrase would pair every item containing it with every document containing it. For such a seed,
    the join key is extended with the words selected by each of its ``proofs``. Contexts that share an extended key
    are interchangeable, so they are deduplicated.
    """
    skewed_seeds_df = (
        contexts_df.groupBy("seed")
        .count()
        .filter(col("count") > MAX_CONTEXTS)
        .select("seed")
    )
    if skewed_seeds_df.isEmpty():
        return hits_df.join(contexts_df.drop("mask"), "seed")
    skewed_seeds_df = materialize(skewed_seeds_df).withColumn("is_crowded", lit(True))
    proofs_by_mask = array(
        *(lit(seeds.proofs(mask)).cast("array<bigint>") for mask in seeds.masks)
    )

    def extend_join_key(df: DataFrame, context_col: str) -> DataFrame:
        row_proofs = when(col("is_crowded"), proofs_by_mask[col("mask")]).otherwise(
            lit([0])
        )
        return (
            df.join(skewed_seeds_df, "seed", "left")
            .withColumn("proof", explode(row_proofs))
            .withColumn(
                "chosen",
                F.filter(
                    context_col, lambda _, position: bit_get("proof", position) == 1
                ),
            )
            .filter(~array_contains("chosen", 0))
            .withColumn("seed", xxhash64("seed", "proof", "chosen"))
        )

    unique_contexts_df = materialize(
        extend_join_key(contexts_df, "expected")
        .filter("proof = 0 OR bit_count(proof) = needed")
        .groupBy("seed", when(col("proof") == 0, struct("expected", "needed")))
        .agg(_min_by_item_id(struct("expected", "needed")).alias("first"))
        .select("seed", "first.item_id", "first.value.*")
    )
    return extend_join_key(hits_df, "around").join(unique_contexts_df, "seed")


def _min_by_item_id(value: Column) -> Column:
    """Aggregate to the smallest ``item_id`` (nulls last) and the minimum ``value`` for that item."""
    return F.min(
        struct(isnull("item_id").alias("is_null"), "item_id", value.alias("value"))
    )


def _extract_seeds(
    df: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast[np.ndarray] | None = None
) -> DataFrame:
    """Return one row per ``seed`` occurrence, optionally prefiltered by a Bloom filter.

    ``around`` holds the hashes of the context words, zero-padded beyond the text boundaries.
    """
    context_offsets = np.arange(-seeds.lead, seeds.window)

    def process_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, size=1 << 20):
            words, starts = _word_hashes(chunk["text"].to_pylist(), seeds.window)
            n_words = np.diff(starts) - seeds.window
            for mask_index, mask in enumerate(seeds.masks):
                hashes = _masked_hashes(words, mask, mask_index)
                positions = (
                    _probe_bloom_filter(hashes, bloom_filter.value)
                    if bloom_filter
                    else np.arange(len(hashes))
                )
                positions = positions[
                    (words[positions] != 0) & (words[positions + len(mask) - 1] != 0)
                ]
                row_indices = np.searchsorted(starts, positions, side="right") - 1
                contexts = words.view(np.int64)[
                    positions[:, None] + context_offsets
                ].ravel()
                columns = {
                    "key": chunk["key"].take(row_indices),
                    "n_words": n_words[row_indices],
                    "position": positions - starts[row_indices],
                    "mask": np.full(len(positions), mask_index, np.int32),
                    "seed": hashes.view(np.int64)[positions],
                    "around": pa.ListArray.from_arrays(
                        np.arange(len(positions) + 1) * len(context_offsets), contexts
                    ),
                }
                yield pa.record_batch(columns)

    seed_columns_ddl = (
        "n_words bigint, position bigint, mask int, seed bigint, around array<bigint>"
    )
    return map_batches(
        df, process_batches, f"{df.select('key').schema.toDDL()}, {seed_columns_ddl}"
    )


def _word_hashes(texts: list[str], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes with ``padding`` zeros around each text, and the texts' start offsets."""
    tokenized = [_WORD.findall(text.casefold()) for text in texts]
    zeros = [0] * padding
    hashes = chain.from_iterable(
        chain(map(xxh3_64_intdigest, map(str.encode, words)), zeros)
        for words in tokenized
    )
    return np.fromiter(chain(zeros, hashes), np.uint64), padding + lengths_to_offsets(
        [len(words) + padding for words in tokenized]
    )


def _masked_hashes(words: np.ndarray, mask: str, salt: int) -> np.ndarray:
    hashes = np.full(len(words) - len(mask) + 1, salt, np.uint64)
    for offset in _get_mask_offsets(mask):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= _MIX
    return hashes


def _build_bloom_filter(contexts_df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the benchmark seeds, aggregating the blocks on the executors."""
    bloom_filter = np.zeros(
        min(MAX_SIEVE_CELLS, 2 << contexts_df.count().bit_length()), np.int64
    )
    bits = expr(
        " | ".join(
            f"shiftleft(1L, CAST(shiftright(seed, {shift}) & 63 AS int))"
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    block_indices, values = (
        contexts_df.groupBy(col("seed").bitwiseAND(len(bloom_filter) - 1))
        .agg(bit_or(bits))
        .toArrow()
        .columns
    )
    bloom_filter[block_indices.to_numpy()] = values.to_numpy()
    return bloom_filter


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the positions of the hashes that may be in the Bloom filter."""
    hashes = hashes.view(np.int64)
    blocks = bloom_filter[hashes & len(bloom_filter) - 1]
    positions = np.flatnonzero(blocks)
    for shift in _BLOOM_HASH_SHIFTS:
        positions = positions[
            blocks[positions] >> (hashes[positions] >> shift & 63) & 1 == 1
        ]
    return positions


def _word_match_bitmask(seeds: SpacedSeeds) -> Column:
    """Build a bitmask of the context words that match between the document and the benchmark item."""
    bits = (
        f"IF(around[{position}] = expected[{position}] AND around[{position}] != 0, {1 << position}L, 0L)"
        for position in range(seeds.lead + seeds.window)
    )
    return expr(" | ".join(bits))
