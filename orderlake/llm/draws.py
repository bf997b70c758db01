"""Deterministic per-row random numbers that are stable across task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from orderlake.sources.scratch import materialize

_COPIES_PER_TASK = 10_000


def with_random_hashes(
    documents: DataFrame, seed: int, *metadata_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign every row a 64-bit ``draw``, a seeded hash of its id and text.

    Rows with the same id and text are numbered and rehashed, so even large duplicate groups are uniformly distributed.
    Returns the rows nested in a ``record`` struct, and a narrow materialized DataFrame of each draw with the
    ``metadata_cols`` derived from its ``record``, so totals can be computed without rescanning the texts.
    """
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    records_df = documents.select(row_hash.alias("draw"), struct("*").alias("record"))
    metadata_df = materialize(records_df.select("draw", *metadata_cols))
    duplicate_hashes_df = materialize(
        metadata_df.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if duplicate_hashes_df.isEmpty():
        return records_df, metadata_df

    last_index = col("count") - 1
    rehashed_df = (
        records_df.join(duplicate_hashes_df, "draw", "left_semi")
        .groupBy("record")
        .count()
        .withColumn(
            "first", explode(sequence(lit(0), last_index, lit(_COPIES_PER_TASK)))
        )
        .repartition(
            documents.sparkSession.sparkContext.defaultParallelism,
            "first",
            "record.doc_id",
        )
        .withColumn(
            "copy",
            explode(
                sequence(
                    "first", least(col("first") + _COPIES_PER_TASK - 1, last_index)
                )
            ),
        )
        .select(xxhash64(lit(seed), to_json("record"), "copy").alias("draw"), "record")
    )
    records_df = records_df.join(duplicate_hashes_df, "draw", "left_anti").unionByName(
        rehashed_df
    )
    return records_df, materialize(records_df.select("draw", *metadata_cols))


def hash_to_unit_interval(hash_col: Column | str) -> Column:
    """Map a 64-bit hash to the interval [0, 1), preserving order."""
    return shiftright(hash_col, 11) / float(1 << 53) + 0.5


def record_size(text_col: Column | str = "record.text") -> Column:
    """Return the text's UTF-8 byte length (0 for null), plus one for the trailing separator."""
    return (coalesce(octet_length(text_col), lit(0)).cast("bigint") + 1).alias("size")
