"""Table definitions: the schema, key and partitioning that a stored table must have."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Partition:
    """A partition column of a stored table, derived from a SQL expression over the table's columns."""

    name: str
    dtype: str
    expression: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their Spark types, key and optional partitioning.

    A table with a ``version`` column supports upserts, keeping the highest version per key. ``required``,
    ``widths`` (in characters) and ``references`` (foreign keys) are warehouse constraints.
    """

    name: str
    columns: Mapping[str, str] = field(repr=False)
    key: tuple[str, ...] = ()
    partition: Partition | None = None
    version: str | None = None
    required: tuple[str, ...] = field(default=(), repr=False)
    widths: Mapping[str, int] = field(default_factory=dict, repr=False)
    references: Mapping[str, Table] = field(default_factory=dict, repr=False)

    @property
    def not_null(self) -> list[str]:
        """The key and required columns, in schema order."""
        return [name for name in self.columns if name in (*self.key, *self.required)]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, in schema order, and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return spark.range(0).selectExpr(
            *(
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def columns_named(self, *names: str) -> dict[str, str]:
        """Return the definitions of the given columns, for reuse in another table's schema."""
        return {name: self.columns[name] for name in names}
