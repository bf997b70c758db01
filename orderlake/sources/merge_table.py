"""Merge-on-read tables stored as numbered Parquet folders of full snapshots and incremental deltas."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from orderlake.operators.joins import MAX_BROADCAST_HASHES, prefilter_lookup
from orderlake.sources import files
from orderlake.table import Table

# Commit marker, written after a folder's data. Spark skips files whose names start with an underscore.
COMPLETE_MARKER = "_COMPLETE"
# Manifest of the partition folders that a snapshot inherits from earlier snapshots.
_BORROWED = "_BORROWED"
_SNAPSHOT = "snapshot"
_DELTA = "delta"


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table consisting of the latest snapshot in ``folder`` and any subsequent deltas.

    Each write goes to a new numbered folder and is committed with a marker file, so failed writes
    leave the previous version intact and concurrent readers are unaffected. A merge writes only the
    incoming rows. Streams pass their own ``batch`` IDs, and already committed batches are skipped.
    If no ID is given, the next one is used. Concurrent writers are not supported.

    ``combine`` reduces its input to one row per key and must be commutative and associative.
    After ``max_deltas`` deltas, the next merge compacts the table into a snapshot to bound read cost.
    """

    spark: SparkSession
    folder: str
    table: Table
    combine: Callable[[DataFrame], DataFrame] | None = None
    max_deltas: int = 16

    def is_new(self) -> bool:
        return not self._complete_parts()

    def has(self, batch: int) -> bool:
        return batch < _next_batch_id(self._complete_parts())

    def snapshot_folder(self) -> str | None:
        return next(map(self._path, self._live_parts()), None)

    def read(self) -> DataFrame:
        """Read the declared columns, followed by the partition column if the table has one."""
        return self._apply(*self._read_parts(self._live_parts()))

    def lookup(self, keys: DataFrame, column: str, row_count: int) -> DataFrame:
        """Return a superset of the rows whose key ``column`` is in ``keys``, which has at most ``row_count`` values.

        Files are scanned once and filtered before ``combine``, so looking up a few keys avoids a large shuffle.
        """
        return self.table.conform(
            self.combine(prefilter_lookup(self.uncombined(), keys, column, row_count))
        )

    def uncombined(self) -> DataFrame:
        """Return the unmerged union of the snapshot and deltas, which allows predicate pushdown to the files."""
        snapshot, deltas = self._read_parts(self._live_parts())
        return snapshot if deltas is None else snapshot.unionByName(deltas)

    def declare(self) -> None:
        """Create an empty table if it does not exist. No data files are written."""
        if self.is_new():
            self.mark_complete(self.new_folder())

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self._write(self._live_parts(), batch, _SNAPSHOT, rows)

    def stage(self, rows: DataFrame, partitions: Collection[int] | None = None) -> str:
        """Stage the next snapshot and return its folder. It is invisible to readers until ``mark_complete``.

        If ``partitions`` is given, only those partitions of ``rows`` are written. The rest are inherited by reference.
        """
        live_parts = self._live_parts()
        folder = self.new_folder(_next_batch_id(live_parts))
        rows = repartition_for_write(self.table, rows)
        if partitions is None:
            create_writer(self.table, rows).parquet(folder)
            return folder
        if len(live_parts) != 1:
            raise ValueError(
                f"replacing partitions needs a snapshot without deltas at {self.folder}"
            )
        (current,), column = live_parts, self.table.partition.name
        create_writer(self.table, rows.filter(col(column).isin(*partitions))).parquet(
            folder
        )
        existing = (
            f"{current}/{name}"
            for name in files.glob_names(
                self.spark, self._path(f"{current}/{column}=*")
            )
        )
        replaced = {f"{column}={value}" for value in partitions}
        inherited = sorted(
            part
            for part in (*existing, *self._borrowed(current))
            if basename(part) not in replaced
        )
        files.write_text(self.spark, f"{folder}/{_BORROWED}", "\n".join(inherited))
        return folder

    def mark_complete(self, folder: str) -> None:
        files.write_text(self.spark, f"{folder}/{COMPLETE_MARKER}")

    def merge(self, rows: DataFrame, batch: int | None = None) -> None:
        """Upsert ``rows``, using ``combine`` to resolve rows that share a key."""
        rows = self.table.conform(rows)
        live_parts = self._live_parts()
        if len(live_parts) <= self.max_deltas:
            self._write(
                live_parts,
                batch,
                _DELTA if live_parts else _SNAPSHOT,
                self.combine(rows),
            )
        else:
            snapshot, deltas = self._read_parts(live_parts)
            changes = rows if deltas is None else rows.unionByName(deltas)
            self._write(live_parts, batch, _SNAPSHOT, self._apply(snapshot, changes))

    def new_folder(self, batch: int = 0, kind: str = _SNAPSHOT) -> str:
        """Return a unique path per write attempt, so output from aborted attempts is never mixed in or deleted."""
        return self._path(f"{batch:012d}-{uuid.uuid4().hex[:8]}-{kind}")

    def superseded_folders(self) -> list[str]:
        """List committed folders that new readers no longer need. Cleanup is left to the storage retention policy."""
        live_parts = self._live_parts()
        referenced = {
            *live_parts,
            *(
                dirname(part)
                for name in live_parts[:1]
                for part in self._borrowed(name)
            ),
        }
        return [
            self._path(name)
            for name in self._complete_parts()
            if name not in referenced
        ]

    def _apply(self, snapshot: DataFrame, deltas: DataFrame | None) -> DataFrame:
        """Merge deltas into the snapshot. Small deltas shuffle only candidate rows; large ones shuffle all rows once.

        Candidates are selected by key hash. Rows selected by a hash collision pass through ``combine`` unchanged.
        """
        if deltas is None:
            return snapshot
        if deltas.count() > MAX_BROADCAST_HASHES:
            return self.table.conform(self.combine(snapshot.unionByName(deltas)))
        key_hash = xxhash64(*self.table.key)
        delta_hashes = broadcast(deltas.select(key_hash.alias("touched")))
        join_cond = key_hash == col("touched")
        combined = self.combine(
            snapshot.join(delta_hashes, join_cond, "left_semi").unionByName(deltas)
        )
        return snapshot.join(delta_hashes, join_cond, "left_anti").unionByName(
            self.table.conform(combined)
        )

    def _path(self, part: str) -> str:
        return f"{self.folder}/{part}"

    def _complete_parts(self) -> list[str]:
        return files.list_folders_containing(self.spark, self.folder, COMPLETE_MARKER)

    def _live_parts(self) -> list[str]:
        parts = self._complete_parts()
        snapshot_index = max(
            (index for index, name in enumerate(parts) if name.endswith(_SNAPSHOT)),
            default=0,
        )
        return parts[snapshot_index:]

    def _borrowed(self, snapshot: str) -> list[str]:
        manifest = self._path(f"{snapshot}/{_BORROWED}")
        return (
            files.read_text(self.spark, manifest).splitlines()
            if files.exists(self.spark, manifest)
            else []
        )

    def _read_parts(self, live_parts: list[str]) -> tuple[DataFrame, DataFrame | None]:
        """Read the snapshot (empty for a new table) and the union of all deltas (``None`` if there are none)."""
        if not live_parts:
            return self.table.empty(self.spark), None
        ddl = self.table.ddl
        partition = self.table.partition
        reader = self.spark.read.schema(
            f"{ddl}, {partition.name} {partition.dtype}" if partition else ddl
        )
        snapshot_path, *delta_paths = map(self._path, live_parts)
        snapshot = reader.parquet(snapshot_path)
        deltas = reader.parquet(*delta_paths) if delta_paths else None
        for base, paths in groupby(
            map(self._path, self._borrowed(live_parts[0])), dirname
        ):
            snapshot = snapshot.unionByName(
                reader.option("basePath", base).parquet(*paths),
                allowMissingColumns=True,
            )
        return snapshot, deltas

    def _write(
        self, live_parts: list[str], batch: int | None, kind: str, rows: DataFrame
    ) -> None:
        batch = _next_batch_id(live_parts) if batch is None else batch
        if batch >= _next_batch_id(live_parts):
            folder = self.new_folder(batch, kind)
            create_writer(self.table, repartition_for_write(self.table, rows)).parquet(
                folder
            )
            self.mark_complete(folder)


def repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Conform ``rows``, then add any partition column and rebalance on it to avoid small or unevenly sized files."""
    conformed = table.conform(rows)
    if table.partition is None:
        return conformed
    partition_value = expr(table.partition.expression).cast(table.partition.dtype)
    return conformed.withColumn(table.partition.name, partition_value).hint(
        "rebalance", table.partition.name
    )


def create_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    return (
        rows.write.partitionBy(table.partition.name) if table.partition else rows.write
    )


def _next_batch_id(parts: list[str]) -> int:
    return int(parts[-1].split("-")[0]) + 1 if parts else 0
