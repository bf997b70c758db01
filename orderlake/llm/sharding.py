"""Shuffled shards with balanced row counts, written by a two-pass external shuffle."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.types import StructType

from orderlake.llm.draws import record_size, with_random_hashes
from orderlake.operators.running import running_totals

BUCKET_BYTES = 16 << 20
# Estimated memory overhead per row, excluding its text.
_ROW_BYTES = 128
_BUCKETS_PER_BLOCK = 10_000
_MAX_TASKS = 100_000


def write_shards(
    documents: DataFrame,
    output_dir: str,
    shards: int = 8,
    seed: int = 42,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the documents in random order to a new Parquet table, partitioned by ``shard``, and return it.

    The first pass assigns rows by a seeded hash to buckets of about ``bucket_bytes``. The second loads each
    bucket, applies a Fisher-Yates shuffle and writes it. The concatenated buckets form one uniform permutation,
    which is split into shards whose row counts differ by at most one; ``slot`` is the zero-based row index within
    a shard. The order depends on the rows and the arguments, not on the cluster or the input partitioning.

    Every row is written once with all its columns and nulls, except that existing ``shard`` and ``slot`` columns
    are overwritten. Identical texts and duplicate rows are shuffled independently. Empty input produces an
    empty ``output_dir``.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    records, row_metadata = with_random_hashes(
        documents.drop("shard", "slot"), seed, record_size()
    )
    row_count, total_bytes = row_metadata.agg(
        F.count("*"), F.sum(col("size") + _ROW_BYTES)
    ).first()
    n_buckets = max(shards, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket = pmod("draw", lit(n_buckets)).alias("bucket")
    counts = row_metadata.groupBy(bucket).count()
    ends = running_totals(
        counts,
        ["bucket"],
        {"end": col("count")},
        block=expr(f"bucket div {_BUCKETS_PER_BLOCK}"),
    )
    shard_starts = np.array(
        [-(-shard * row_count // shards) for shard in range(shards)]
    )

    def shuffle_bucket(rows: pa.Table, bucket_metadata: pa.Table) -> pa.Table:
        (bucket_info,) = bucket_metadata.to_pylist()
        order = np.argsort(rows["draw"].to_numpy())[
            fisher_yates(len(rows), seed, bucket_info["bucket"])
        ]
        positions = np.arange(bucket_info["end"] - len(rows), bucket_info["end"])
        shard = (np.searchsorted(shard_starts, positions, side="right") - 1).astype(
            np.int32
        )
        return pa.table(
            {
                "record": rows["record"].take(order),
                "shard": shard,
                "slot": positions - shard_starts[shard],
            }
        )

    sharded = (
        _group_by_bucket(records.select("*", bucket), n_buckets)
        .cogroup(_group_by_bucket(ends.select("bucket", "end"), n_buckets))
        .applyInArrow(
            shuffle_bucket,
            StructType([records.schema["record"]])
            .add("shard", "integer")
            .add("slot", "long"),
        )
        .select("record.*", "slot", "shard")
    )
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard", compression="zstd"
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def fisher_yates(count: int, *seeds: int) -> list[int]:
    """Return a uniform permutation of ``range(count)``, using a bit stream that is stable across NumPy versions."""
    random_bits = (
        np.random.PCG64([seed % (1 << 64) for seed in seeds]).random_raw(count).tolist()
    )
    order = list(range(count))
    for i in range(count - 1, 0, -1):
        j = random_bits[i] * (i + 1) >> 64
        order[i], order[j] = order[j], order[i]
    return order


def _group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group by bucket, with one bucket per partition or, above ``_MAX_TASKS``, evenly sized ranges of buckets."""
    n_partitions = min(n_buckets, _MAX_TASKS)
    with_task_id = df.withColumn(
        "task", expr(f"CAST(bucket * {n_partitions} div {n_buckets} AS int)")
    )
    return with_task_id.repartitionById(n_partitions, "task").groupBy("task", "bucket")
