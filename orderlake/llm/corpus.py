"""Corpus table schemas and the row keys that operators use to identify documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from orderlake.session import apply_job_defaults
from orderlake.sources.extracts import ExtractSource
from orderlake.table import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})

# Each key is two bigints regardless of text length, so a row limit bounds the broadcast size.
MAX_BROADCAST_KEYS = 1_000_000


def read(spark: SparkSession, data_dir: str, table: Table = DOCUMENTS) -> DataFrame:
    return ExtractSource(apply_job_defaults(spark), data_dir).read(table)


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(name: str = "text") -> Column:
    """Make a text column safe to decode by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(name, lit(""))).alias(name)


def row_key() -> Column:
    """Build a compact, non-null document key. The text hash distinguishes different texts that share an id."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_records(documents: DataFrame) -> DataFrame:
    """Return each row's ``key``, with its columns nested in a ``record`` struct to avoid name collisions."""
    return documents.select(row_key(), struct("*").alias("record"))


def exclude_by_key(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` matches a ``key`` in ``excluded_df``, which should be materialized.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the texts. Above that, they are shuffled once.
    """
    keys_df = excluded_df.select("key")
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        keys_df = broadcast(keys_df)
    return (
        to_keyed_records(documents).join(keys_df, "key", "left_anti").select("record.*")
    )
