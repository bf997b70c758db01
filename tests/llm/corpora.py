"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "record",
    "count",
    "draw",
    "size",
    "bucket",
    "line",
    "words",
    "kept",
    "run",
    "a.b",
    "c d",
)


def prose(seed: int, word_count: int = 60) -> str:
    """Generate deterministic text from random pseudo-words, stop words and periods."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ner",
        "sto",
        "ul",
        "vé",
        "ran",
        "dis",
        "po",
        "te",
        "wen",
    )

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(("the", "of", "and", "in", "a", "to", "is", "for"))
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(word_count))


# Nulls, blank texts, a very long text, a very long word, duplicate rows, one ID with two texts, and duplicate texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c\n"),
    (None, prose(1)),
    (None, None),
    (4, "\n".join(prose(100 + line, 100) for line in range(600))),
    (5, "x" * 20_000),
    (6, prose(2)),
    (6, prose(2)),
    (7, prose(3)),
    (7, prose(4)),
    (-8, prose(3)),
    (2**62, "İß naïve  日本語 🙂 it's\x00<|endoftext|>"),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            create_map(lit(1), lit(name)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def read_sample_rows(
    data_dir: str,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def query_documents(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.execute(sql).fetchall()
