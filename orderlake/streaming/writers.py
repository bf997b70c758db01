"""Helpers for creating and running checkpointed stream writers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderlake.sources.lake import Lake
from orderlake.sources.merge_table import MergeTable
from orderlake.table import Table

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def create_checkpointed_writer(
    stream_df: DataFrame, lake: Lake, table: Table
) -> DataStreamWriter:
    """Create a writer that resumes from the lake's checkpoint for ``table``."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{lake.state_folder}/streams/{table.name}"
    )


def create_merge_writer(
    stream_df: DataFrame,
    lake: Lake,
    target: MergeTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Create a writer that transforms each batch and merges it into ``target``, skipping replayed batch IDs.

    ``transform`` runs as a batch job, so adaptive query execution can split skewed join keys.
    """
    writer = create_checkpointed_writer(stream_df, lake, target.table)
    return writer.foreachBatch(
        lambda batch_df, batch_id: target.merge(transform(batch_df), batch_id)
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    every: str | None = None,
    partitions: int | None = None,
) -> None:
    """Process the available data and stop, or keep running if ``every`` sets a trigger interval such as '1 minute'.

    ``partitions`` overrides the session's shuffle partition count for this stream. Spark fixes that count
    when the stream first starts, and batches are small, so use about one partition per core.
    """
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, partitions or original_partitions)
    try:
        query = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
    query.awaitTermination()
