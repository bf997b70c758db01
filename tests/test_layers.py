"""Test silver and gold layer transformations on hand-written rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from orderlake.jobs import publish
from orderlake.plans import changes, gold, silver, source
from orderlake.plans.source import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from orderlake.sources.lake import Lake
from tests.comparing import collect_sorted_rows
from tests.shops import (
    NOON,
    change,
    customer,
    make_dataframe,
    item,
    order,
    payment,
    make_valid_tables,
    product,
    review,
    sighting,
    write_shop,
)


def test_order_is_delayed_when_at_least_24_hours_late(spark):
    orders = [
        order("a second short", days_late=1 - 1 / 86400),
        order("an hour early", days_late=-1 / 24),
        order("no promise", days_late=5, **{ESTIMATED_DELIVERY_AT: None}),
        order("one day", status="canceled", days_late=1),
        order("undelivered", days_late=None),
    ]
    assert collect_sorted_rows(
        silver.clean_orders(make_dataframe(spark, source.ORDERS, orders)),
        "order_id",
        *silver.DELIVERY_METRICS,
    ) == [
        ("a second short", 10, 0, 0),
        ("an hour early", 9, -1, 0),
        ("no promise", 15, None, 0),
        ("one day", 11, 1, 1),
        ("undelivered", None, None, 0),
    ]


def test_zip_reference_uses_most_frequent_names_and_mean_coordinates(spark):
    geolocations = [
        *[sighting("1000", "Tuvã - SP", "RJ", -10.0, math.nan)] * 2,
        sighting("01000", "Aba", "SP", -40.0, -5.0),
        *[sighting("01000", None, "SP", None, None)] * 3,
        sighting("tie", "b", "ﬁ"),
        sighting("tie", "a", "🙂"),
        sighting("", None, None, math.nan, None),
        sighting(None),
    ]
    assert collect_sorted_rows(
        silver.build_zip_reference(
            make_dataframe(spark, source.GEOLOCATION, geolocations)
        )
    ) == [
        ("00000", None, None, None, None, None),
        ("00tie", "a", "ﬁ", -23.0, -46.0, "a"),
        ("01000", "Tuvã - SP", "SP", -20.0, -5.0, "tuva"),
    ]


def test_zip_reference_city_overrides_customer_city(spark):
    geolocations = [
        sighting("1", "Herval d'Oeste"),
        sighting("2", None),
        sighting("3", ""),
    ]
    zip_reference_df = silver.build_zip_reference(
        make_dataframe(spark, source.GEOLOCATION, geolocations)
    )
    customers = [
        customer("corrected", zip_prefix="001", state="sc "),
        customer("empty", zip_prefix="3"),
        customer("no city", zip_prefix="2", city="São Tuva"),
        customer("no state", zip_prefix="1", state=None),
        customer("no zip", zip_prefix=None, city=None),
    ]
    enriched_df = silver.enrich_with_location(
        make_dataframe(spark, source.CUSTOMERS, customers), zip_reference_df, "customer"
    )
    assert collect_sorted_rows(
        enriched_df, "customer_id", "geolocation_lat", "city_final", "location_full"
    ) == [
        ("corrected", -23.0, "herval d'oeste", "Herval D'Oeste, SC , Brazil"),
        ("empty", -23.0, "", ", SP, Brazil"),
        ("no city", -23.0, "sao tuva", "Sao Tuva, SP, Brazil"),
        ("no state", -23.0, "herval d'oeste", None),
        ("no zip", None, None, None),
    ]


def test_missing_measures_are_imputed_with_median_of_positive_values(spark):
    weights = [1, 2, 3, 10, 0, None, -5]
    rows = [
        product(str(i), None, weight, 2000, 2000, 2000)
        for i, weight in enumerate(weights)
    ]
    products_df = make_dataframe(spark, source.PRODUCTS, rows)
    cleaned_df = silver.clean_products(products_df, silver.compute_medians(products_df))
    assert [
        weight
        for _, weight in collect_sorted_rows(
            cleaned_df, "product_id", "product_weight_g"
        )
    ] == [1, 2, 3, 10, 2.5, 2.5, -5]
    assert set(
        collect_sorted_rows(cleaned_df, "product_category_name", "volume_cm3")
    ) == {("outros", 8e9)}


@pytest.mark.parametrize("exact", [True, False])
def test_measure_without_positive_values_is_null(spark, exact):
    products_df = make_dataframe(
        spark, source.PRODUCTS, [product(category="", width=0)]
    )
    cleaned_df = silver.clean_products(
        products_df, silver.compute_medians(products_df, exact)
    )
    assert collect_sorted_rows(
        cleaned_df, "product_category_name", "product_width_cm", "volume_cm3"
    ) == [("", None, None)]


def test_only_positive_payments_are_kept(spark):
    payments = [
        payment(number=i, value=value)
        for i, value in enumerate(("0.00", "-1.00", None, "0.01"))
    ]
    assert collect_sorted_rows(
        silver.clean_payments(make_dataframe(spark, source.PAYMENTS, payments)),
        "payment_sequential",
    ) == [(3,)]


def test_clean_reviews_treats_missing_message_column_as_no_comment(spark):
    reviews_df = make_dataframe(spark, source.REVIEWS, [review(message="")])
    columns = "review_comment_message", "has_comment"
    assert collect_sorted_rows(silver.clean_reviews(reviews_df), *columns) == [("", 1)]
    assert collect_sorted_rows(
        silver.clean_reviews(reviews_df.drop("review_comment_message")), *columns
    ) == [(None, 0)]


def test_clean_changes_counts_unparseable_timestamps(spark):
    # Both synthetic timestamps are intentionally unparseable.
    malformed_change = change(
        7,
        order(
            days_late=None,
            **{APPROVED_AT: "soon", ESTIMATED_DELIVERY_AT: "2020-02-30 10:15:00"},
        ),
    )
    cleaned_df = changes.clean_changes(
        make_dataframe(spark, source.CHANGES, [malformed_change, malformed_change])
    )
    assert collect_sorted_rows(
        cleaned_df, PURCHASED_AT, APPROVED_AT, DELIVERED_AT, "bad_times"
    ) == [(NOON, None, None, 2)]


def test_calendar_covers_five_years(spark):
    days = collect_sorted_rows(gold.build_calendar(spark))
    assert len(days) == 1827
    assert days[0] == (20160101, date(2016, 1, 1), 2016, 1, 1, 1, 4, "Friday", 0)
    assert days[1][-3:] == (5, "Saturday", 1)
    assert days[-1][:2] == (20201231, date(2020, 12, 31))


def test_sales_are_accepted_or_quarantined_with_first_failed_rule(spark, tmp_path):
    orders = [
        order(),
        order("next year", "nobody", bought=datetime(2021, 1, 1)),
        order("stranger", "nobody"),
        order("wordy", status="x" * 21),
    ]
    items_by_reason = {
        "missing_value": item("stranger", 1, seller_id=None),
        "outside_calendar": item("next year", 2, product_id="nothing"),
        "over_limit": item("o1", 3, price="99999999.99", freight="0.01"),
        "unknown_customer": item("stranger", 4),
        "unknown_order": item("lost", 5, product_id=None),
        "unknown_product": item("stranger", 6, product_id="G1", seller_id="nobody"),
        "unknown_seller": item("stranger", 7, seller_id="s1 "),
    }
    items = [*items_by_reason.values(), item("wordy", 8), item("o1", 9, price=None)]
    data_dir = write_shop(
        tmp_path, make_valid_tables() | {source.ORDERS: orders, source.ITEMS: items}
    )

    quarantined_df = publish.sales_quarantine(spark, data_dir, f"{tmp_path}/lake")
    assert collect_sorted_rows(quarantined_df, "order_item_id", "reason") == list(
        enumerate([*items_by_reason, "over_limit"], 1)
    )
    accepted_df = Lake.at(spark, f"{tmp_path}/lake").gold.read(gold.SALES)
    assert collect_sorted_rows(
        accepted_df, "order_item_id", "fk_data_venda", "total_value"
    ) == [(9, 20190304, None)]


def test_customer_dimension_deduplicates_source_keys(spark, tmp_path):
    customers = [customer(person="p2"), customer(person="p1"), customer("c2")]
    dimension_df = publish.dim_clientes(
        spark, write_shop(tmp_path, make_valid_tables() | {source.CUSTOMERS: customers})
    )
    assert collect_sorted_rows(
        dimension_df, "customer_id", "customer_unique_id", "regiao"
    ) == [
        ("c1", "p1", "Sudeste"),
        ("c2", "p1", "Sudeste"),
    ]
