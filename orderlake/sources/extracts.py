"""Batch and streaming readers for source tables delivered as Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from orderlake.table import Table


class TableSource(Protocol):
    """Interface for reading the shop's source tables with their declared schemas."""

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class ExtractSource:
    """A folder with one ``<table>.parquet`` file or folder per source table."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )


@dataclass(frozen=True)
class Landing:
    """A streaming source for incoming Parquet files, with one subfolder per source table."""

    spark: SparkSession
    folder: str
    max_bytes_per_batch: int | None = None

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"

    def stream(self, table: Table) -> DataFrame:
        reader = self.spark.readStream.schema(table.ddl).option(
            "recursiveFileLookup", True
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(self.path(table))
