"""Union DataFrames and unpivot aggregates into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

Value = Column | str | float


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def struct_array(rows: Iterable[Mapping[str, Value]]) -> Column:
    """Build an array with one struct per mapping. Non-column values become literals."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Value]]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this needs no Python worker."""
    return spark.range(1, numPartitions=1).select(inline(struct_array(rows)))


def summarize(df: DataFrame, aggregations: Iterable[Mapping[str, Value]]) -> DataFrame:
    """Compute all aggregations in a single pass and return one row per mapping, even if ``df`` is empty."""
    return df.agg(struct_array(aggregations).alias("reports")).select(inline("reports"))
