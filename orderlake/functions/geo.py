"""Column functions for Brazilian regions, state-to-state routes and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    concat,
    cos,
    greatest,
    isnan,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371

# State codes for each of Brazil's five regions, and the fallback label for unmatched codes.
REGION_STATES = {
    "Norte": ("AM", "RR", "AP", "PA", "TO", "RO", "AC"),
    "Nordeste": ("MA", "PI", "CE", "RN", "PE", "PB", "SE", "AL", "BA"),
    "Centro-Oeste": ("MT", "MS", "GO", "DF"),
    "Sudeste": ("SP", "RJ", "ES", "MG"),
    "Sul": ("PR", "RS", "SC"),
}
OTHER_REGION = "Outros"


def region_of(state: Column) -> Column:
    """Map a state code to its region. Null, lowercase and unknown codes map to ``OTHER_REGION``."""
    matches = (
        when(state.isin(*states), region) for region, states in REGION_STATES.items()
    )
    return coalesce(*matches, lit(OTHER_REGION))


def route_key(seller_state: Column | str, customer_state: Column | str) -> Column:
    """Build a route key such as 'SP_RJ' from the seller and customer states; null if either is null."""
    return concat(seller_state, lit("_"), customer_state)


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in km between points in degrees; null if a coordinate is null or non-finite."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lng_b - lng_a)
    # Floating-point error can push the value just outside the domain of sqrt and asin.
    clamped = least(greatest(hav_angle, lit(0.0)), lit(1.0))
    return when(
        hav_angle.isNotNull() & ~isnan(hav_angle),
        2 * EARTH_RADIUS_KM * asin(sqrt(clamped)),
    )


def shipping_distance_km() -> Column:
    """Return the distance in km from (``seller_lat``, ``seller_lng``) to (``customer_lat``, ``customer_lng``)."""
    return great_circle_km(
        *map(col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng"))
    )
