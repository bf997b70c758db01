"""Incrementally update the ZIP reference table as new geolocation records arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.text import pad_zip
from orderlake.operators.keys import sum_per_key
from orderlake.plans import source
from orderlake.plans.zip_reference import (
    CITY,
    COORDINATES,
    STATE,
    ZIP,
    consolidate,
    aggregate_geolocations,
)
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import cached
from orderlake.streaming.writers import create_checkpointed_writer
from orderlake.table import Table

ZIP_AGGREGATES = Table(
    "geo_tallies",
    {
        **source.GEOLOCATION.columns_named(ZIP, CITY, STATE),
        "points": "bigint",
        **{f"{name}_sum": "double" for name in COORDINATES},
        **{f"{name}_count": "bigint" for name in COORDINATES},
    },
    key=(ZIP, CITY, STATE),
)
# A ZIP's point count only increases, so it can serve as the version column.
CURRENT_ZIP_REFERENCE = Table(
    "current_geo_reference",
    {
        ZIP: "string",
        "point_count": "bigint",
        **source.GEOLOCATION.columns_named(CITY, STATE, *COORDINATES),
    },
    key=(ZIP,),
    version="point_count",
)


def track_zip_reference(sightings: DataFrame, lake: Lake) -> DataStreamWriter:
    """Merge each batch into the stored aggregates and recompute the reference rows for the ZIPs in that batch.

    The aggregates have one row per ZIP and city/state spelling, not per input record, so their size levels off.
    """
    aggregates = lake.silver.stored(
        ZIP_AGGREGATES, partial(sum_per_key, key=ZIP_AGGREGATES.key)
    )
    reference = lake.silver.stored(CURRENT_ZIP_REFERENCE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_geolocations(batch_df.withColumn(ZIP, pad_zip(col(ZIP))))
        ) as batch_aggregates:
            aggregates.merge(batch_aggregates, batch_id)
            reference.merge(
                consolidate(
                    aggregates.lookup(batch_aggregates, ZIP, batch_aggregates.count())
                ),
                batch_id,
            )

    return create_checkpointed_writer(
        sightings, lake, CURRENT_ZIP_REFERENCE
    ).foreachBatch(process_batch)


def read_current_zip_reference(lake: Lake) -> DataFrame:
    """Return each ZIP's point count, city, state and coordinates, as written by ``track_zip_reference``."""
    return lake.silver.stored(CURRENT_ZIP_REFERENCE).read()
