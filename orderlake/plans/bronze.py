"""Bronze layer: unmodified source rows with an ingestion timestamp."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from orderlake.functions.temporal import timestamp_ntz_literal
from orderlake.plans import source
from orderlake.table import Partition, Table

INGESTION_COLUMNS = {"ingestion_date": source.TIMESTAMP_TYPE}
BY_INGESTION_DAY = Partition("ingestion_day", "date", "CAST(ingestion_date AS date)")

# The bronze table for each source table. The change feed is append-only and already has an ingestion timestamp.
TABLES_BY_SOURCE: dict[Table, Table] = {
    table: replace(table, columns={**table.columns, **INGESTION_COLUMNS})
    for table in source.TABLES
}
TABLES_BY_SOURCE[source.CHANGES] = replace(source.CHANGES, partition=BY_INGESTION_DAY)


def now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all other timestamps in the lake."""
    return datetime.now(UTC).replace(tzinfo=None)


def with_ingestion_date(df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Add ``ingestion_date`` as a literal so that it is consistent across task retries."""
    return df.withColumn("ingestion_date", timestamp_ntz_literal(ingested_at))
