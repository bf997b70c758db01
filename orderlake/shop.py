"""A common interface to the shop's cleaned tables, whether stored in a lake or derived from extracts."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from orderlake.functions.measures import money_sum
from orderlake.functions.text import pad_zip
from orderlake.plans import bronze, gold, silver, source
from orderlake.plans.zip_reference import (
    LATITUDE,
    LONGITUDE,
    ZIP,
    compute_zip_centroids,
)
from orderlake.session import apply_job_defaults, run_concurrently
from orderlake.sources import files
from orderlake.sources.extracts import ExtractSource
from orderlake.sources.lake import Lake
from orderlake.sources.scratch import materialize
from orderlake.table import Table

MIN_SCORE = 1
MAX_SCORE = 5
MAX_NEGATIVE_SCORE = 2
MIN_POSITIVE_SCORE = 4


def _storable(view: Callable[[Shop], DataFrame]) -> property:
    """Wrap a view as a property that returns the copy materialized by ``Shop.prepared`` when there is one."""
    return property(
        lambda shop: shop._stored_views.get(view.__name__) or view(shop),
        doc=view.__doc__,
    )


class Shop:
    """Silver tables and shared reporting views, derived from raw tables on demand.

    A ``role`` is 'customer' or 'seller'.
    """

    def __init__(self, spark: SparkSession, read_raw: Callable[[Table], DataFrame]):
        self.spark = apply_job_defaults(spark)
        self._read_raw = read_raw
        self._stored_views: dict[str, DataFrame] = {}

    @staticmethod
    def open(spark: SparkSession, data: ShopData) -> Shop:
        """Open a folder as a lake if it has a silver layer, otherwise as extracts. A ``Shop`` is returned as is."""
        if isinstance(data, Shop):
            return data
        if files.exists(spark, f"{data}/silver"):
            return StoredShop(Lake.at(spark, data))
        return Shop(spark, ExtractSource(spark, data).read)

    def prepared(self) -> Shop:
        """Return a copy of the shop with its order-level views materialized for reuse across reports."""
        views = {
            "addressed_orders": self.addressed_orders,
            "order_ratings": self.order_ratings,
        }
        stored = run_concurrently(
            self.spark,
            {name: partial(materialize, view) for name, view in views.items()},
        )
        prepared = copy(self)
        prepared._stored_views = {
            **stored,
            "sold_orders": stored["addressed_orders"].select(self.sold_orders.columns),
        }
        return prepared

    def raw(self, table: Table) -> DataFrame:
        """Read a raw source table."""
        return self._read_raw(table)

    def cleaned(self, table: Table) -> DataFrame:
        """Return a silver table without its ingestion metadata."""
        return silver.build_table(
            table, self.raw, lambda: self._zip_reference, lambda: self._medians
        )

    def addresses(self, role: str) -> DataFrame:
        """Return customers or sellers with only their source columns, which avoids the ZIP reference join."""
        return self.raw(source.PARTIES[role])

    def positions(self, role: str) -> DataFrame:
        """Return the ID, state and ZIP coordinates (``<role>_lat``, ``<role>_lng``) of each customer or seller."""
        return self._positioned(role).select(
            f"{role}_id",
            f"{role}_state",
            col(LATITUDE).alias(f"{role}_lat"),
            col(LONGITUDE).alias(f"{role}_lng"),
        )

    def _positioned(self, role: str) -> DataFrame:
        padded_zip = pad_zip(col(f"{role}_zip_code_prefix"))
        return self.addresses(role).join(
            self._zip_positions, padded_zip == col(ZIP), "left"
        )

    @cached_property
    def _medians(self) -> dict[str, float | None]:
        return silver.compute_medians(self.raw(source.PRODUCTS))

    @cached_property
    def _zip_reference(self) -> DataFrame:
        return materialize(self.cleaned(silver.ZIP_REFERENCE))

    @cached_property
    def _zip_positions(self) -> DataFrame:
        return materialize(compute_zip_centroids(self.raw(source.GEOLOCATION)))

    @property
    def customers(self) -> DataFrame:
        return gold.with_region(self.cleaned(silver.CUSTOMERS))

    @property
    def sellers(self) -> DataFrame:
        return self.cleaned(silver.SELLERS)

    @property
    def products(self) -> DataFrame:
        return self.cleaned(silver.PRODUCTS)

    @property
    def categories(self) -> DataFrame:
        """Each product's cleaned ``category``, derived without computing the product medians."""
        category = silver.clean_category(col("product_category_name"))
        return self.raw(source.PRODUCTS).select(
            "product_id", category.alias("category")
        )

    @property
    def orders(self) -> DataFrame:
        return self.cleaned(silver.ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.cleaned(silver.ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.cleaned(silver.PAYMENTS)

    @property
    def reviews(self) -> DataFrame:
        """Reviews deduplicated to one row per review and order."""
        return self._reviews_where()

    @property
    def sales(self) -> DataFrame:
        """The sales fact table before quarantine, so that report totals include all sales."""
        return gold.build_sales(self.items, self.orders)

    def modelled(self, table: Table) -> DataFrame:
        """Build a star schema table, before duplicate keys are resolved and sales are quarantined."""
        build = {
            gold.CALENDAR: lambda: gold.build_calendar(self.spark),
            gold.CUSTOMERS: lambda: self.customers,
            gold.PRODUCTS: lambda: self.products,
            gold.SELLERS: lambda: self.sellers,
            gold.SALES: lambda: self.sales,
            gold.PAYMENTS: lambda: self.payments,
            gold.REVIEWS: lambda: self.reviews,
        }[table]
        return table.conform(build())

    @staticmethod
    def totals_of(items: DataFrame) -> DataFrame:
        """Aggregate ``items`` into ``item_count`` and ``order_value`` per order ID."""
        by_order = items.groupBy("order_id")
        return by_order.agg(
            count("*").alias("item_count"),
            money_sum("total_value").alias("order_value"),
        )

    @property
    def order_totals(self) -> DataFrame:
        """Item totals per order ID, including IDs missing from the orders table."""
        return self.totals_of(self.items)

    @_storable
    def sold_orders(self) -> DataFrame:
        """``order_totals`` left-joined to orders. Order columns are null for unmatched IDs."""
        return self.order_totals.join(self.orders, "order_id", "left")

    @_storable
    def addressed_orders(self) -> DataFrame:
        """``sold_orders`` enriched with ``regiao``, plus the customer's unique ID and state (null if unmatched)."""
        customers = self.addresses("customer").select(
            "customer_id", "customer_unique_id", "customer_state"
        )
        return gold.with_region(self.sold_orders.join(customers, "customer_id", "left"))

    @property
    def present(self) -> Column:
        """The as-of timestamp, 24 hours after the latest purchase. Replaces wall-clock time for reproducibility."""
        return self.orders.select(
            F.max(source.PURCHASED_AT) + expr("INTERVAL 24 HOURS")
        ).scalar()

    @property
    def orders_in_transit(self) -> DataFrame:
        return self.orders.filter(silver.is_in_transit())

    @property
    def delivered_orders(self) -> DataFrame:
        return self.orders.filter(silver.is_delivered())

    @property
    def deliveries(self) -> DataFrame:
        """Delivered orders with at least one item."""
        return self.sold_orders.filter(silver.is_delivered())

    @property
    def order_payments(self) -> DataFrame:
        """``payment_count`` and ``paid_value`` for each order ID with at least one payment."""
        return self.payments.groupBy("order_id").agg(
            count("*").alias("payment_count"),
            money_sum("payment_value").alias("paid_value"),
        )

    @property
    def ratings(self) -> DataFrame:
        """Reviews with a score in the valid range."""
        return self._reviews_where(col("review_score").between(MIN_SCORE, MAX_SCORE))

    @_storable
    def order_ratings(self) -> DataFrame:
        """``review_count``, ``score_sum`` and ``unhappy_count`` for each rated order."""
        return self.ratings.groupBy("order_id").agg(
            count("*").alias("review_count"),
            F.sum("review_score").alias("score_sum"),
            count_if(col("review_score") <= MAX_NEGATIVE_SCORE).alias("unhappy_count"),
        )

    @property
    def comments(self) -> DataFrame:
        """Reviews that have a comment."""
        return self._reviews_where(col("has_comment") == 1)

    def opinions(self, *conditions: Column) -> DataFrame:
        """Return non-neutral reviews with comments, labeled negative (``is_unhappy`` 1) or positive (0)."""
        score = col("review_score")
        is_negative = score.between(MIN_SCORE, MAX_NEGATIVE_SCORE)
        is_positive = score.between(MIN_POSITIVE_SCORE, MAX_SCORE)
        reviews = self._reviews_where(
            col("has_comment") == 1, is_negative | is_positive, *conditions
        )
        return reviews.withColumn("is_unhappy", is_negative.cast("int"))

    def _reviews_where(self, *conditions: Column) -> DataFrame:
        """Filter reviews before deduplicating, since Spark cannot infer that this predicate pushdown is safe."""
        return gold.build_reviews(
            reduce(DataFrame.where, conditions, self.cleaned(silver.REVIEWS))
        )


class StoredShop(Shop):
    """A shop backed by a lake's bronze and silver layers. Each access reads the table's current version.

    Orders include any merged changes.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, self._landed)
        self._bronze = lake.bronze
        self._silver = lake.silver

    def _landed(self, table: Table) -> DataFrame:
        """Read a source table from bronze. The change feed has its own stream and is empty until first ingested."""
        if table is source.CHANGES and not self._bronze.has(
            bronze.TABLES_BY_SOURCE[table]
        ):
            return table.empty(self.spark)
        return self._bronze.read(bronze.TABLES_BY_SOURCE[table]).select(*table.columns)

    def cleaned(self, table: Table) -> DataFrame:
        return self._silver.read(table).drop(*silver.LINEAGE_COLUMNS)

    def addresses(self, role: str) -> DataFrame:
        return self._positioned(role).select(*source.PARTIES[role].columns)

    def _positioned(self, role: str) -> DataFrame:
        return self.cleaned(silver.TABLES_BY_ROLE[role])

    @property
    def categories(self) -> DataFrame:
        return self.products.select(
            "product_id", col("product_category_name").alias("category")
        )


# Query input: an extracts folder, a lake root, or a Shop backed by any other source.
ShopData = str | Shop
