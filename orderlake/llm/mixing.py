"""Mix sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.draws import record_size, hash_to_unit_interval, with_random_hashes
from orderlake.sources.scratch import materialize

PARTITION_BYTES = 32 << 20

# Maps a source's name and size in bytes to its weight. Weights are relative and need not sum to one.
Weights = Callable[[Column, Column], Column]


def fixed_weights(
    by_source: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign fixed weights by source name, falling back to ``default_weight``. A ``None`` key matches null sources."""
    if not all(
        0 <= weight < math.inf for weight in (default_weight, *by_source.values())
    ):
        raise ValueError("weights must be finite and not negative")

    def get_weight(source: Column, _size: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in by_source.items()
        )
        return coalesce(*cases, lit(float(default_weight)))

    return get_weight


def tempered_weights(exponent: float) -> Weights:
    """Weight each source by ``size ** exponent``: 1 preserves the input proportions, 0 weights all sources equally."""
    return lambda _source, size: F.pow(size, exponent)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    epochs: float = 1.0,
    seed: int = 42,
    explained: bool = True,
) -> DataFrame:
    """Resample and shuffle documents so the expected byte share of each ``source`` is proportional to its weight.

    The target size is ``epochs`` times the input size. A source's sampling ``rate`` is its share of that target
    divided by its input size. Each document's copy count is Poisson-distributed with that mean, sampled by inverting
    the CDF at a seeded hash of the document. At a rate of one, about 37% of documents are therefore omitted.

    Returns the input columns and, if ``explained``, ``rate``, ``copy`` (zero-based) and ``shuffle_key``, replacing
    any columns with those names. The output is globally sorted by the shuffle key and independent of the input
    partitioning. Null is treated as a separate source, null or empty text counts as one byte, and duplicate rows or
    ids are sampled independently. The result is empty if the input is empty or all its sources have zero weight.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative")
    source_key = struct("record.source").alias("origin")
    records, metadata = with_random_hashes(documents, seed, source_key, record_size())
    sizes = materialize(metadata.groupBy("origin").agg(F.sum("size").alias("size")))
    weight = weights(col("origin.source"), col("size"))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum(weight)).first()
    target_bytes = epochs * (total_size or 0)
    rates = sizes.select(
        "origin",
        (weight / (total_weight or 1.0) * target_bytes / col("size")).alias("rate"),
    )

    copy_count = arrow_udf(_sample_copy_counts, "bigint")(
        hash_to_unit_interval("draw"), "rate"
    )
    partitions = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        math.ceil(target_bytes / PARTITION_BYTES),
    )
    shuffled = (
        records.select("*", source_key)
        .join(rates, "origin")
        .withColumn("copies", copy_count)
        .withColumn(
            "copy",
            explode(when(col("copies") > 0, sequence(lit(0), col("copies") - 1))),
        )
        .select("record", "rate", "copy", xxhash64("draw", "copy").alias("shuffle_key"))
        .repartitionById(
            partitions,
            floor(hash_to_unit_interval("shuffle_key") * partitions).cast("int"),
        )
        .sortWithinPartitions("shuffle_key")
    )
    extra_cols = ("rate", "copy", "shuffle_key") if explained else ()
    return shuffled.select(
        *(col("record")[c].alias(c) for c in documents.drop(*extra_cols).columns),
        *extra_cols,
    )


def poisson_quantiles(probabilities: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest count at which the Poisson CDF exceeds each probability.

    The PMF is computed in log space over a window around the mean to avoid underflow for large means. Outside
    that window, the CDF is indistinguishable from zero or one in double precision.
    """
    if mean == 0:
        return np.zeros(len(probabilities), np.int64)
    half_width = 10 * math.sqrt(mean) + 30
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    log_mass = np.concatenate(([0.0], np.cumsum(math.log(mean) - np.log(counts[1:]))))
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return counts[
        np.searchsorted(cumulative / cumulative[-1], probabilities, side="right")
    ]


def _sample_copy_counts(uniform: pa.Array, rate: pa.Array) -> pa.Array:
    probabilities = uniform.to_numpy()
    means = rate.to_numpy()
    copy_counts = np.zeros(len(means), np.int64)
    for mean in np.unique(means):
        copy_counts[means == mean] = poisson_quantiles(
            probabilities[means == mean], mean
        )
    return pa.array(copy_counts)
