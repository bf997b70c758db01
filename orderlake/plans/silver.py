"""Silver layer: cleaned data. Transformations pass through extra columns, including the ingestion timestamp."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    percentile_approx,
    upper,
    when,
    zeroifnull,
)

from orderlake.functions.measures import flag
from orderlake.functions.temporal import DAY, elapsed_whole, parse_time
from orderlake.functions.text import clean_comment, clean_name, pad_zip, title_case
from orderlake.operators.reshape import summarize
from orderlake.operators.running import median_per_key
from orderlake.plans import source
from orderlake.plans.bronze import INGESTION_COLUMNS
from orderlake.plans.source import (
    DELIVERED_AT,
    ORDER_TIMESTAMPS,
    PRODUCT_MEASURES,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from orderlake.plans.zip_reference import (
    CITY,
    COORDINATES,
    STATE,
    ZIP,
    consolidate,
    aggregate_geolocations,
)
from orderlake.table import Table

DEFAULT_CATEGORY = "outros"
COUNTRY = "Brazil"
CHANGE_ID = "change_id"
# Columns that record a silver row's origin. They are not exposed to reports.
LINEAGE_COLUMNS = (*INGESTION_COLUMNS, CHANGE_ID)
DELIVERY_METRICS = {
    "delivery_days": "int",
    "delay_diff_days": "int",
    "is_delayed": "int",
}

ZIP_REFERENCE = Table(
    "silver_geo_reference",
    {
        **source.GEOLOCATION.columns_named(ZIP, CITY, STATE, *COORDINATES),
        "geolocation_city_normalized": "string",
    },
    key=(ZIP,),
)
_LOCATION_COLUMNS = {
    **ZIP_REFERENCE.columns,
    "city_final": "string",
    "location_full": "string",
}


def _extend_table(
    source_table: Table, name: str, extra_columns: Mapping[str, str]
) -> Table:
    return Table(
        name,
        {**source_table.columns, **extra_columns, **INGESTION_COLUMNS},
        source_table.key,
    )


# Each order stores its last merged change id. Full-extract rows have none and count as older than any change.
ORDERS = replace(
    _extend_table(
        source.ORDERS, "silver_orders", {**DELIVERY_METRICS, CHANGE_ID: "bigint"}
    ),
    version=CHANGE_ID,
)
PRODUCTS = _extend_table(
    source.PRODUCTS,
    "silver_products",
    dict.fromkeys((*PRODUCT_MEASURES, "volume_cm3"), "double"),
)
CUSTOMERS = _extend_table(source.CUSTOMERS, "silver_customers", _LOCATION_COLUMNS)
SELLERS = _extend_table(source.SELLERS, "silver_sellers", _LOCATION_COLUMNS)
ITEMS = _extend_table(
    source.ITEMS, "silver_order_items", {"total_value": "decimal(11,2)"}
)
PAYMENTS = _extend_table(source.PAYMENTS, "silver_payments", {})
REVIEWS = _extend_table(source.REVIEWS, "silver_reviews", {"has_comment": "int"})

TABLES_BY_ROLE = {"customer": CUSTOMERS, "seller": SELLERS}
TABLES = (ZIP_REFERENCE, ORDERS, PRODUCTS, CUSTOMERS, SELLERS, ITEMS, PAYMENTS, REVIEWS)


def build_zip_reference(sightings: DataFrame) -> DataFrame:
    """Return one row per padded ZIP with its most frequent city (raw and normalized), state and mean coordinates."""
    locations = consolidate(aggregate_geolocations(sightings))
    return ZIP_REFERENCE.conform(
        locations.withColumn("geolocation_city_normalized", clean_name(col(CITY)))
    )


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse the order timestamp columns that are strings. Unparseable values become null."""
    dtypes = dict(orders.dtypes)
    return orders.withColumns(
        {
            name: parse_time(col(name))
            for name in ORDER_TIMESTAMPS
            if dtypes[name] == "string"
        }
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Add the whole days from purchase to delivery and from estimated to actual delivery, plus the delay flag.

    An order is delayed if it is delivered at least 24 hours after the estimate. Undelivered orders are not delayed.
    """
    days_late = elapsed_whole(DAY, ESTIMATED_DELIVERY_AT, DELIVERED_AT).cast("int")
    return parse_order_timestamps(orders).withColumns(
        {
            "delivery_days": elapsed_whole(DAY, PURCHASED_AT, DELIVERED_AT).cast("int"),
            "delay_diff_days": days_late,
            "is_delayed": flag(days_late > 0),
        }
    )


def is_delivered() -> Column:
    """Return whether an order has a delivery timestamp, regardless of its status."""
    return isnotnull(DELIVERED_AT)


def is_in_transit() -> Column:
    return col("order_status").isin(*source.IN_TRANSIT_STATUSES)


def clean_category(category: Column) -> Column:
    """Normalize the category and replace null with ``DEFAULT_CATEGORY``. An empty string stays a separate category."""
    return coalesce(clean_name(category), lit(DEFAULT_CATEGORY))


def compute_medians(products: DataFrame, exact: bool = True) -> dict[str, float | None]:
    """Compute the median of each product measure's positive values, if it has any. Collects at most four rows."""
    if not exact:
        return dict(
            estimate_medians(products)
            .select("column_name", "median_estimate")
            .collect()
        )
    positive_values = products.unpivot(
        [], list(PRODUCT_MEASURES), "measure", "value"
    ).filter(col("value") > 0)
    return dict(
        median_per_key(
            positive_values, ["measure"], "value", block_size=1 << 16
        ).collect()
    )


def estimate_medians(products: DataFrame) -> DataFrame:
    """Compute each measure's positive count, null-or-zero count and approximate median in a single pass.

    The median covers positive values only and has a rank error of at most 0.01%.
    """
    aggregations = (
        {
            "column_name": name,
            "positive_count": count_if(col(name) > 0),
            "fill_count": count_if(zeroifnull(name) == 0),
            "median_estimate": percentile_approx(
                when(col(name) > 0, col(name)), 0.5
            ).cast("double"),
        }
        for name in PRODUCT_MEASURES
    )
    return summarize(products, aggregations)


def clean_products(
    products: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    """Clean the category, impute null or zero measures with the medians and add the volume.

    Negative measures are preserved so that data quality checks can detect them.
    """

    def impute(measure: str) -> Column:
        return when(col(measure) != 0, col(measure).cast("double")).otherwise(
            lit(medians.get(measure))
        )

    return products.withColumns(
        {
            "product_category_name": clean_category(col("product_category_name")),
            **{measure: impute(measure) for measure in PRODUCT_MEASURES},
        }
    ).withColumn(
        "volume_cm3",
        col("product_length_cm") * col("product_height_cm") * col("product_width_cm"),
    )


def enrich_with_location(
    df: DataFrame, zip_reference: DataFrame, role: str
) -> DataFrame:
    """Enrich customers or sellers (``role`` 'customer' or 'seller') with the coordinates and city of their ZIP.

    The ZIP's most frequent city takes precedence, with the user-entered city as the fallback.
    """
    zip_col, city_col, state_col = (
        f"{role}_{suffix}" for suffix in ("zip_code_prefix", "city", "state")
    )
    zip_lookup = zip_reference.withColumn(
        "zip_title", title_case(col("geolocation_city_normalized"))
    )
    display_city = coalesce("zip_title", title_case(col("city_final")))
    return (
        df.withColumn(zip_col, pad_zip(col(zip_col)))
        .join(zip_lookup, col(zip_col) == col(ZIP), "left")
        .withColumn(
            "city_final",
            coalesce("geolocation_city_normalized", clean_name(col(city_col))),
        )
        .withColumn(
            "location_full",
            concat(display_city, lit(", "), upper(state_col), lit(f", {COUNTRY}")),
        )
        .drop("zip_title")
    )


def clean_items(items: DataFrame) -> DataFrame:
    """Add ``total_value``, the exact sum of price and freight; it is null if either is."""
    return items.withColumn("total_value", col("price") + col("freight_value"))


def clean_payments(payments: DataFrame) -> DataFrame:
    """Keep only payments with a positive value."""
    return payments.filter(col("payment_value") > 0)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Clean the comment and add the ``has_comment`` flag. A missing comment column is treated as null."""
    comment_col = "review_comment_message"
    message = (
        col(comment_col) if comment_col in reviews.columns else lit(None).cast("string")
    )
    return reviews.withColumn(comment_col, clean_comment(message)).withColumn(
        "has_comment", flag(col(comment_col).isNotNull())
    )


def build_table(
    table: Table,
    read_raw: Callable[[Table], DataFrame],
    get_zip_reference: Callable[[], DataFrame],
    get_medians: Callable[[], Mapping[str, float | None]],
) -> DataFrame:
    """Build a silver table from its source table, fetching the ZIP reference or medians only if needed."""
    source_table, transform = {
        ZIP_REFERENCE: (source.GEOLOCATION, build_zip_reference),
        ORDERS: (source.ORDERS, clean_orders),
        PRODUCTS: (source.PRODUCTS, lambda df: clean_products(df, get_medians())),
        CUSTOMERS: (
            source.CUSTOMERS,
            lambda df: enrich_with_location(df, get_zip_reference(), "customer"),
        ),
        SELLERS: (
            source.SELLERS,
            lambda df: enrich_with_location(df, get_zip_reference(), "seller"),
        ),
        ITEMS: (source.ITEMS, clean_items),
        PAYMENTS: (source.PAYMENTS, clean_payments),
        REVIEWS: (source.REVIEWS, clean_reviews),
    }[table]
    return transform(read_raw(source_table))
