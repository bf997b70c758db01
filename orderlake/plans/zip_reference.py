"""Build the ZIP reference table: one city, state and centroid per ZIP prefix, from raw geolocation points.

Aggregation runs in two stages. The partial aggregates are additive, so they are combined before the
shuffle, which mitigates skew from hot ZIPs, and a stream can update them without rereading old points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, struct, try_divide, when

from orderlake.functions.text import pad_zip
from orderlake.operators.keys import sum_per_key

ZIP = "geolocation_zip_code_prefix"
CITY = "geolocation_city"
STATE = "geolocation_state"
LATITUDE = "geolocation_lat"
LONGITUDE = "geolocation_lng"
COORDINATES = (LATITUDE, LONGITUDE)


def _nan_to_null(column: str) -> Column:
    return when(~isnan(column), col(column))


def aggregate_geolocations(geolocations: DataFrame) -> DataFrame:
    """Compute point counts and coordinate sums and counts per raw ZIP, city and state."""
    return (
        geolocations.filter(col(ZIP).isNotNull())
        .groupBy(ZIP, CITY, STATE)
        .agg(
            count("*").alias("points"),
            *(F.sum(_nan_to_null(name)).alias(f"{name}_sum") for name in COORDINATES),
            *(count(_nan_to_null(name)).alias(f"{name}_count") for name in COORDINATES),
        )
    )


def consolidate(partial_aggregates: DataFrame) -> DataFrame:
    """Return each padded ZIP's point count, centroid and most frequent city and state (smallest value on ties)."""
    padded = partial_aggregates.withColumn(ZIP, pad_zip(col(ZIP)))
    # Each partial aggregate becomes two rows: one for its city and one for its state.
    unpivoted = padded.unpivot(
        padded.drop(CITY, STATE).columns, [CITY, STATE], "field", "value"
    )
    value_totals = sum_per_key(unpivoted, [ZIP, "field", "value"])

    def most_frequent_value(field: str) -> Column:
        is_candidate = (col("field") == field) & col("value").isNotNull()
        return F.min(
            when(is_candidate, struct((-col("points")).alias("rarity"), "value"))
        )["value"]

    def sum_measure(measure: str) -> Column:
        return F.sum(when(col("field") == STATE, col(measure)))

    return value_totals.groupBy(ZIP).agg(
        sum_measure("points").alias("point_count"),
        *(most_frequent_value(field).alias(field) for field in (CITY, STATE)),
        *(
            try_divide(sum_measure(f"{name}_sum"), sum_measure(f"{name}_count")).alias(
                name
            )
            for name in COORDINATES
        ),
    )


def compute_zip_centroids(geolocations: DataFrame) -> DataFrame:
    """Compute the centroid of each padded ZIP in a single shuffle, without reading city or state."""
    return (
        geolocations.filter(col(ZIP).isNotNull())
        .groupBy(pad_zip(col(ZIP)).alias(ZIP))
        .agg(*(avg(_nan_to_null(name)).alias(name) for name in COORDINATES))
    )
