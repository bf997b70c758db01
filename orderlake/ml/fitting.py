"""Helpers that make Spark ML training reproducible and fitted models serializable."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64


def repartition_and_sort(
    df: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by a hash of the unique key, because random sampling in training depends on row layout.

    The same input then produces the same model on any cluster, even if lost partitions are recomputed.
    """
    hashed = df.withColumn("place", xxhash64(*key))
    return (
        hashed.repartition(_task_count(row_count), "place")
        .sortWithinPartitions("place")
        .drop("place")
    )


def _task_count(row_count: int) -> int:
    """Return the task count: one per 5,000 rows, capped at eight per four million rows (rounded up)."""
    return max(
        min(math.ceil(row_count / 5_000), 8 * math.ceil(row_count / 4_000_000)), 1
    )


def drop_training_summary(model: Model) -> Model:
    """Drop a fitted model's training summary.

    The summary references the Spark session, which cannot be serialized to executors once it has observed a metric.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model
