"""Join helpers optimized for skewed keys and small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

# Each hash takes eight bytes, regardless of key length.
MAX_BROADCAST_HASHES = 1_000_000
_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to an aggregate grouped by the same key.

    Spark would reuse the aggregate's partitioning, which prevents adaptive query execution (AQE) from
    splitting skewed partitions. A no-op ``coalesce`` hides that partitioning from the planner.
    """
    return df.join(aggregate.coalesce(_PARTITION_COUNT_UPPER_BOUND), key, how)


def with_key_exists_flag(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add a ``known_<key>`` flag indicating whether the row's key exists in ``parents``.

    Uses an outer join because AQE cannot split skewed partitions for an EXISTS subquery.
    """
    flag_col = f"known_{key}"
    parent_keys = parents.select(key).distinct().withColumn(flag_col, lit(True))
    return join_aggregate(df, parent_keys, key, "left").withColumn(
        flag_col, isnotnull(flag_col)
    )


def prefilter_lookup(
    lookup: DataFrame, df: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Prefilter a large ``lookup`` by the join keys in ``df`` to avoid shuffling the whole table.

    ``row_count`` is an upper bound on the rows in ``df``. If it is small enough, the key hashes are
    broadcast to filter the lookup during the scan. Otherwise the lookup is returned unchanged.
    The subsequent join produces the same result either way.
    """
    if row_count > MAX_BROADCAST_HASHES:
        return lookup
    key_hashes = df.select(xxhash64(key).alias("wanted_hash"))
    return lookup.join(
        broadcast(key_hashes), xxhash64(key) == col("wanted_hash"), "left_semi"
    )
