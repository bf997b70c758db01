"""Data quality reports on city name variants in the sources and on ZIP reference coverage and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from orderlake.functions.text import clean_name, pad_zip, title_case
from orderlake.operators.components import connected_components
from orderlake.operators.joins import join_aggregate
from orderlake.operators.keys import sum_per_key
from orderlake.operators.reshape import union_all
from orderlake.plans import silver, source
from orderlake.plans.zip_reference import CITY, LATITUDE, LONGITUDE, STATE, ZIP
from orderlake.shop import Shop, ShopData
from orderlake.sources.scratch import materialize

# A city name is a candidate for a ZIP if it has at least 1 / MAX_CITY_NAMES_PER_ZIP of the ZIP's points.
MAX_CITY_NAMES_PER_ZIP = 5


def city_name_cleaning(spark: SparkSession, data: ShopData) -> DataFrame:
    """Return each distinct raw city name with its cleaned name, display name and occurrence count."""
    shop = Shop.open(spark, data)
    city_columns = {
        source.GEOLOCATION: CITY,
        source.CUSTOMERS: "customer_city",
        source.SELLERS: "seller_city",
    }
    raw_names = union_all(
        shop.raw(table).select(col(name).alias("raw_name"))
        for table, name in city_columns.items()
    )
    return (
        raw_names.filter(col("raw_name").isNotNull())
        .groupBy("raw_name")
        .agg(count("*").alias("uses"))
        .withColumn("clean_name", clean_name(col("raw_name")))
        .select(
            "raw_name",
            "clean_name",
            title_case(col("clean_name")).alias("title_name"),
            "uses",
        )
    )


def dq_zip_coverage(spark: SparkSession, data: ShopData) -> DataFrame:
    """Count customers and sellers per state with an unmatched ZIP, no coordinates, corrected city or state conflict."""
    shop = Shop.open(spark, data)

    def compute_coverage(role: str) -> DataFrame:
        source_state = col(f"{role}_state")
        reference_city = col("geolocation_city_normalized")
        is_corrected = reference_city.isNotNull() & ~reference_city.eqNullSafe(
            clean_name(col(f"{role}_city"))
        )
        by_state = shop.cleaned(silver.TABLES_BY_ROLE[role]).groupBy(
            lit(role).alias("entity"), source_state.alias("state")
        )
        return by_state.agg(
            count("*").alias("row_count"),
            count_if(isnull(ZIP)).alias("unmatched"),
            count_if(isnotnull(ZIP) & (isnull(LATITUDE) | isnull(LONGITUDE))).alias(
                "no_position"
            ),
            count_if(is_corrected).alias("city_changed"),
            count_if(col(STATE) != source_state).alias("state_conflicts"),
        )

    return union_all(map(compute_coverage, silver.TABLES_BY_ROLE))


def city_spelling_groups(spark: SparkSession, data: ShopData) -> DataFrame:
    """Group cleaned city names into connected components, linking candidates for the same ZIP.

    Each group is labeled with its most frequent name. Groups with more than one name indicate
    misspellings or ZIPs that span city boundaries.
    """
    zip_city_counts = _count_points_by_city(
        Shop.open(spark, data).raw(source.GEOLOCATION)
    )
    city_components = materialize(
        zip_city_counts.groupBy("city_name")
        .agg(F.sum("points").alias("point_count"))
        .join(
            connected_components(
                _build_shared_zip_edges(zip_city_counts)
            ).withColumnRenamed("node", "city_name"),
            "city_name",
            "left",
        )
        .withColumn("component", coalesce("component", "city_name"))
    )
    most_frequent_name = F.min(
        struct((-col("point_count")).alias("rarity"), "city_name")
    )["city_name"]
    groups = city_components.groupBy("component").agg(
        most_frequent_name.alias("group_name"), count("*").alias("group_size")
    )
    return join_aggregate(city_components, groups, "component").drop("component")


def _count_points_by_city(geolocations: DataFrame) -> DataFrame:
    """Count ``points`` per padded ZIP and cleaned city name. Each raw name is cleaned once per ZIP, not per row."""
    valid_points = geolocations.filter(isnotnull(ZIP) & isnotnull(CITY))
    raw_counts = valid_points.groupBy(ZIP, CITY).agg(count("*").alias("points"))
    cleaned = raw_counts.select(
        pad_zip(col(ZIP)).alias(ZIP), clean_name(col(CITY)).alias("city_name"), "points"
    )
    return materialize(sum_per_key(cleaned, [ZIP, "city_name"])).filter(
        col("city_name") != ""
    )


def _build_shared_zip_edges(zip_city_counts: DataFrame) -> DataFrame:
    """Connect each ZIP's few candidate city names with an edge from each to the alphabetically first."""
    zip_totals = zip_city_counts.groupBy(ZIP).agg(F.sum("points").alias("zip_points"))
    candidates = join_aggregate(zip_city_counts, zip_totals, ZIP).filter(
        col("points") * MAX_CITY_NAMES_PER_ZIP >= col("zip_points")
    )
    return candidates.select(
        "city_name",
        F.min("city_name").over(Window.partitionBy(ZIP)).alias("first_rival"),
    )
