"""Data lake storage: bronze, silver and gold layers with one folder of versioned Parquet data per table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orderlake.operators.keys import latest_per_key
from orderlake.session import apply_job_defaults, run_concurrently
from orderlake.sources.merge_table import (
    MergeTable,
    repartition_for_write,
    create_writer,
)
from orderlake.sources.scratch import create_scratch_folder
from orderlake.table import Table


class TableNotFoundError(FileNotFoundError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class Layer:
    """A folder of tables. Writes conform rows to the declared schema, and each table is overwritten atomically."""

    spark: SparkSession
    root: str

    def stored(
        self, table: Table, combine: Callable[[DataFrame], DataFrame] | None = None
    ) -> MergeTable:
        """Return the backing ``MergeTable``. By default, ``combine`` keeps the highest-version row per key."""
        if table.version and not combine:
            combine = partial(latest_per_key, key=table.key, version=table.version)
        return MergeTable(self.spark, f"{self.root}/{table.name}", table, combine)

    def path(self, table: Table) -> str:
        """Return the latest snapshot's Parquet folder, which excludes deltas and inherited partitions."""
        if folder := self.stored(table).snapshot_folder():
            return folder
        raise TableNotFoundError(f"no complete table at {self.stored(table).folder}")

    def has(self, table: Table) -> bool:
        return not self.stored(table).is_new()

    def read(self, table: Table) -> DataFrame:
        """Read the table with all merges applied: the declared columns, then the partition column, if any."""
        if not self.has(table):
            raise TableNotFoundError(
                f"no complete table at {self.stored(table).folder}"
            )
        return self.stored(table).read()

    def write(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table. A failed write leaves the previous version intact."""
        self.stored(table).replace(rows)

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read back its declared columns."""
        self.write(table, rows)
        return self.read(table).select(*table.columns)

    def declare(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.stored(table).declare()

    def write_together(
        self,
        writes: Mapping[Table, DataFrame],
        partitions: Collection[int] | None = None,
    ) -> None:
        """Overwrite several tables, or only the given ``partitions`` of each, committing once all writes are staged.

        If staging fails for any table, all keep their previous version. Existing files are never modified or deleted.
        """
        steps = {
            table.name: partial(self.stored(table).stage, rows, partitions)
            for table, rows in writes.items()
        }
        staged = run_concurrently(self.spark, steps)
        for table in writes:
            self.stored(table).mark_complete(staged[table.name])

    def append_new(self, table: Table, rows: DataFrame) -> None:
        """Deduplicate ``rows`` by key and append only new keys, so that replays are idempotent.

        Duplicates always share a partition, so only the partition range covered by ``rows`` is scanned.
        """
        self.declare(table)
        partition_value = expr(table.partition.expression)
        min_partition, max_partition = rows.select(
            F.min(partition_value), F.max(partition_value)
        ).first()
        if min_partition is None:
            return
        existing_rows = self.read(table).filter(
            col(table.partition.name).between(min_partition, max_partition)
        )
        key_columns = list(table.key)
        new_rows = rows.dropDuplicates(key_columns).join(
            existing_rows.select(key_columns), key_columns, "left_anti"
        )
        create_writer(table, repartition_for_write(table, new_rows)).mode(
            "append"
        ).parquet(self.path(table))


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers, plus folders for the delay model and for batch and streaming state."""

    spark: SparkSession
    bronze: Layer
    silver: Layer
    gold: Layer
    model_folder: str
    state_folder: str

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None = None, **path_overrides: str
    ) -> Lake:
        """Open the lake at ``root``, or a temporary lake if ``root`` is omitted.

        Pass ``bronze``, ``silver``, ``gold``, ``model`` or ``state`` to override that component's path,
        for example to use a separate bucket.
        """
        apply_job_defaults(spark)
        root = root or create_scratch_folder(spark)
        paths = {
            name: f"{root}/{name}"
            for name in ("bronze", "silver", "gold", "model", "state")
        }
        if unknown := path_overrides.keys() - paths.keys():
            raise ValueError(f"a lake has no part named {', '.join(sorted(unknown))}")
        paths |= path_overrides
        layers = (Layer(spark, paths[name]) for name in ("bronze", "silver", "gold"))
        return cls(spark, *layers, paths["model"], paths["state"])
