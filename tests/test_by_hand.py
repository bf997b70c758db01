"""Test reports and data quality checks against hand-computed results on small datasets."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderlake import catalog
from orderlake.ml.drift import feature_drift
from orderlake.plans import source
from orderlake.plans.source import APPROVED_AT
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.shops import (
    NOON,
    customer,
    item,
    order,
    payment,
    product,
    review,
    seller,
    sighting,
    values,
    write_shop,
)

QUERIES = catalog.queries()
MAY = datetime(2019, 5, 1)
LONG_AGO = datetime(2015, 12, 31)
THREE_DEGREES_KM = 6371 * math.radians(3)

# Order a: 2.5 days late, total 160. Order b: one day early, total 110. Order c: predates the calendar, null price.
# Order d: in transit, total 50, unknown seller. Order e has no items, and order x is missing from the orders table.
SMALL_SHOP = {
    source.GEOLOCATION: [
        sighting(),
        sighting(),
        sighting("90000", "Ponte", "RS", lat=-26.0),
    ],
    source.CUSTOMERS: [
        customer(),
        customer("c2", "p2", "90000", "Pontte", "RS"),
        customer("c3", None, "55555", None, None),
    ],
    source.SELLERS: [seller(), seller("idle", "1000", state="S.P.")],
    source.PRODUCTS: [product(), product("g2", "Luz - SP")],
    source.ORDERS: [
        order("a", days_late=2.5),
        order("b", "c2"),
        order("c", "c3", "canceled", LONG_AGO, days_late=0),
        order("d", "c2", "shipped", MAY, days_late=None),
        order(
            "e",
            "nobody",
            "invoiced",
            days_late=None,
            **{APPROVED_AT: NOON - timedelta(seconds=90)},
        ),
    ],
    source.ITEMS: [
        item("a"),
        item("a", 2, "g2", price="50.00", freight="0.00"),
        item("b"),
        item("c", 1, None, price=None, freight="4.00"),
        item("d", 1, "g2", "gone", "45.00", "5.00"),
        item("x", price="20.00", freight="0.00"),
    ],
    source.PAYMENTS: [
        payment("a", 1, "100.00", "card", 4),
        payment("a", 2, "60.00", "card", 0),
        payment("b", 1, "40.00"),
        payment("d", 1, "0.00"),
        payment("y", 1, "0.01", None, None),
    ],
    source.REVIEWS: [
        *[review("r1", "a", 1, "ruim")] * 2,
        review("r2", "a", 3, "nan"),
        review("r3", "b", 5, ""),
        review("r4", "c", 9),
    ],
}
SMALL_SHOP_RESULTS = {
    "gmv_by_month": [(2019, 3, 3, 270), (2019, 5, 1, 50), (None, None, 2, 20)],
    "average_ticket_by_month": [
        (2019, 3, 2, 135, 1.5),
        (2019, 5, 1, 50, 1),
        (None, None, 2, 10, 1),
    ],
    "executive_kpis": [
        ("month", 2019, 3, 270, 2, 135, 2, 1, 0.5),
        ("month", 2019, 5, 50, 1, 50, 0, 0, None),
        ("year", 2019, None, 320, 3, 320 / 3, 2, 1, 0.5),
        ("total", None, None, 320, 3, 320 / 3, 2, 1, 0.5),
    ],
    "delay_rate_by_month": [(2019, 3, 2, 1, 0.5, 2), (None, None, 1, 0, 0, None)],
    "sla_by_region": [
        ("Sudeste", 1, 1, 1, 12, 2),
        ("Sul", 1, 0, 0, 9, -1),
        ("Outros", 1, 0, 0, 10, 0),
    ],
    "worst_delay_states": [(1, "SP", "Sudeste", 1, 1, 1), (2, "RS", "Sul", 1, 0, 0)],
    "freight_by_state": [
        ("SP", 2, 10, 5, 10 / 150),
        ("RS", 2, 15, 7.5, 15 / 145),
        (None, 2, 4, 2, 0),
    ],
    "delivery_time_by_city": [
        ("SP", "tuva", 1, 12, 12),
        ("RS", "ponte", 1, 9, 9),
        (None, None, 1, 10, 10),
    ],
    "delay_by_distance": [
        (0, 2, 0, 5, 1),
        (250, 1, THREE_DEGREES_KM, 10, 0),
        (None, 1, None, 4, 0),
    ],
    "seller_scorecard": [
        ("s1", 3, 270, 1 / 3, 30, 3),
        ("idle", 0, 0, None, None, None),
    ],
    "category_pareto": [
        ("casa", 1, 240, 24 / 34, 24 / 34),
        ("luz", 2, 100, 10 / 34, 1),
        (None, 3, 0, 0, 1),
    ],
    "customer_ltv_top": [(1, "p1", 160, 1, NOON, NOON), (2, "p2", 160, 2, NOON, MAY)],
    "customer_ltv_rank": [("p1", 160, 1, 1, 1), ("p2", 160, 2, 1, 1)],
    "customer_cohorts": [
        (201903, 0, 2, 2, 1, 270, 135),
        (201903, 2, 2, 1, 0.5, 50, 160),
    ],
    "payment_mix_by_month": [
        (201903, "card", 2, 1, 160, 2, 0.8),
        (201903, "bank_slip", 1, 1, 40, 1, 0.2),
        (None, None, 1, 1, Decimal("0.01"), None, 1),
    ],
    "rating_distribution": [
        (1, 1, 1, 1 / 3, 3),
        (2, 0, 0, 0, 3),
        (3, 1, 0, 1 / 3, 3),
        (4, 0, 0, 0, 3),
        (5, 1, 1, 1 / 3, 3),
    ],
    "delay_vs_rating": [(1, 2, 1, 2, 0.5), (0, 1, 1, 5, 0)],
    "delay_rating_correlation": [("review", 3, -math.sqrt(3) / 2), ("state", 2, -1)],
    "order_summary": [
        ("a", 2, 1, 160, 2, 160, 2, 2, 1),
        ("b", 1, 1, 110, 1, 40, 1, 5, 0),
        ("c", 1, 1, 0, 0, 0, 0, None, 0),
        ("d", 1, 1, 50, 0, 0, 0, None, 0),
        ("e", 0, 0, 0, 0, 0, 0, None, 0),
    ],
    "dq_duplicate_keys": [
        ("shop_geolocation", 3, 2, 1, 2),
        ("shop_customers", 3, 3, 0, 1),
        ("shop_sellers", 2, 2, 0, 1),
        ("shop_products", 2, 2, 0, 1),
        ("shop_orders", 5, 5, 0, 1),
        ("shop_order_items", 6, 6, 0, 1),
        ("shop_order_payments", 5, 5, 0, 1),
        ("shop_order_reviews", 5, 4, 1, 2),
        ("shop_order_changes", 0, 0, 0, 0),
    ],
    "dq_required_values": [
        *(
            ("fato_vendas", name, 6, 0, True)
            for name in ("order_id", "order_item_id", "seller_id")
        ),
        *(("fato_vendas", name, 6, 1, False) for name in ("product_id", "customer_id")),
        *(
            ("fato_vendas", name, 6, 1, False)
            for name in ("horario_venda", "fk_data_venda")
        ),
        *(
            ("fato_pagamentos", name, 4, 0, True)
            for name in ("order_id", "payment_sequential")
        ),
        *(("fato_reviews", name, 4, 0, True) for name in ("review_id", "order_id")),
    ],
    "dq_orphans": [
        ("shop_orders", "customer_id", "nobody", 1),
        ("shop_order_items", "order_id", "x", 1),
        ("shop_order_items", "seller_id", "gone", 1),
        ("shop_order_payments", "order_id", "y", 1),
    ],
    "dq_star_integrity": [
        *(
            (f"dim_{name}", "primary key", 0)
            for name in ("calendario", "clientes", "produtos", "vendedores")
        ),
        *(
            (f"fato_{name}", "primary key", 0)
            for name in ("vendas", "pagamentos", "reviews")
        ),
        ("fato_vendas", "references dim_calendario", 1),
        ("fato_vendas", "references dim_produtos", 0),
        ("fato_vendas", "references dim_vendedores", 1),
        ("fato_vendas", "references dim_clientes", 0),
    ],
    "dq_calendar_gap": [(20151231, "before", 1, 1, 0)],
    "dq_value_limits": [
        *(
            ("dim_clientes", name, 2, 0)
            for name in ("city_final", "customer_state", "location_full")
        ),
        *(
            ("dim_produtos", name, 2, 0)
            for name in ("product_id", "product_category_name")
        ),
        *(("dim_vendedores", name, 2, 0) for name in ("city_final", "location_full")),
        ("dim_vendedores", "seller_state", 2, 1),
        ("fato_pagamentos", "payment_type", 3, 0),
        ("fato_vendas", "order_status", 5, 0),
        ("fato_vendas", "total_value", 5, 0),
        ("fato_reviews", "review_score", 4, 1),
    ],
    "dq_order_timeline": [
        ("c", "date_without_status", None),
        ("e", "approved_before_purchase", 90),
    ],
    "dq_zip_coverage": [
        ("customer", "SP", 1, 0, 0, 0, 0),
        ("customer", "RS", 1, 0, 0, 1, 0),
        ("customer", None, 1, 1, 0, 0, 0),
        ("seller", "SP", 1, 0, 0, 0, 0),
        ("seller", "S.P.", 1, 0, 0, 0, 1),
    ],
    "payment_reconciliation": [
        ("b", 110, 40, -70, "underpaid"),
        ("d", 50, 0, -50, "no_payment"),
        ("x", 20, 0, -20, "no_payment"),
        ("y", 0, Decimal("0.01"), Decimal("0.01"), "no_items"),
    ],
    "unscored_orders": [
        ("d", "shipped", 1, "no_usable_item"),
        ("e", "invoiced", 0, "no_items"),
    ],
    "warehouse_rejects": [("dim_vendedores", "idle", None, "too_long", "seller_state")],
}


@pytest.fixture(scope="module")
def small_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("by_hand"), SMALL_SHOP)


@pytest.mark.parametrize("name", SMALL_SHOP_RESULTS)
def test_query_returns_expected_rows(spark, small_shop, name):
    assert_same_rows(
        collect_sorted_rows(QUERIES[name](spark, small_shop)), SMALL_SHOP_RESULTS[name]
    )


def test_logistics_slices_count_order_once_per_category_and_once_in_total(
    spark, small_shop
):
    slices_df = QUERIES["logistics_slices"](spark, small_shop).filter(
        "regiao = '(All)' AND ano = '(All)'"
    )
    assert collect_sorted_rows(slices_df.drop("regiao", "ano")) == [
        ("(All)", 4, 24, 3, 1, 1 / 3),
        ("(Unknown)", 1, 4, 1, 0, 0),
        ("casa", 2, 20, 2, 1, 0.5),
        ("luz", 1, 0, 1, 1, 1),
    ]


def test_daily_sales_exclude_dates_outside_calendar(spark, small_shop):
    assert collect_sorted_rows(
        QUERIES["calendar_daily_sales"](spark, small_shop).filter("order_count > 0")
    ) == [
        (20190304, date(2019, 3, 4), 2019, 3, 4, 1, 0, "Monday", 0, 2, 270),
        (20190501, date(2019, 5, 1), 2019, 5, 1, 2, 2, "Wednesday", 0, 1, 50),
    ]


def write_shop_with_prices(output_dir, prices: dict[str, str]) -> str:
    """Write a dataset with one customer, product, category, order and item per key in ``prices``."""
    tables = {
        source.CUSTOMERS: [customer(name, name) for name in prices],
        source.PRODUCTS: [product(name, name) for name in prices],
        source.ORDERS: [order(name, name) for name in prices],
        source.ITEMS: [
            item(name, 1, name, price=price, freight="0.00")
            for name, price in prices.items()
        ],
    }
    return write_shop(output_dir, tables)


@pytest.mark.parametrize(("best", "classes"), [("80.00", "ABCC"), ("80.01", "BCCC")])
def test_abc_class_cutoffs_are_inclusive_at_80_and_95_percent(
    spark, tmp_path, best, classes
):
    data_dir = write_shop_with_prices(
        tmp_path, {"aaa": best, "bbb": "15.00", "ccc": "2.50", "ddd": "2.50"}
    )
    assert (
        "".join(
            row[3]
            for row in collect_sorted_rows(
                QUERIES["strategic_categories"](spark, data_dir)
            )
        )
        == classes
    )


def test_pareto_breaks_ties_by_name_and_shares_are_null_for_zero_total(spark, tmp_path):
    data_dir = write_shop_with_prices(
        tmp_path, {"bbb": "5.00", "aaa": "5.00", "ccc": "-10.00"}
    )
    pareto, ranks = (
        collect_sorted_rows(QUERIES[name](spark, data_dir))
        for name in ("category_pareto", "customer_ltv_rank")
    )
    assert pareto == [
        ("aaa", 1, 5, None, None),
        ("bbb", 2, 5, None, None),
        ("ccc", 3, -10, None, None),
    ]
    assert ranks == [
        ("aaa", 5, 1, 1, None),
        ("bbb", 5, 1, 1, None),
        ("ccc", -10, 1, 3, None),
    ]


def test_minimum_review_count_is_ten_per_category_and_five_per_term(spark, tmp_path):
    negative = [review(f"a{i}", "o1", 1, "Péssimo, PESSIMO e ruim") for i in range(4)]
    positive = [review(f"p{i}", "o1", 5, "bom") for i in range(5)]
    tables = {
        source.PRODUCTS: [product(), product("g2", "luz")],
        source.ITEMS: [item(), item(line=2), item(line=3, product_id="g2"), item("o2")],
        source.REVIEWS: [
            *negative * 2,
            *positive,
            review("mixed", "o2", 4, "nada péssimo"),
        ],
    }
    data_dir = write_shop(tmp_path, tables)
    assert_same_rows(
        collect_sorted_rows(QUERIES["worst_rated_categories"](spark, data_dir)),
        [(1, "casa", 10, 3.3, 0.4)],
    )
    assert_same_rows(
        collect_sorted_rows(QUERIES["comment_terms"](spark, data_dir)),
        [("pessimo", 4, 1, 15), ("bom", 0, 5, 1 / 15)],
    )


def test_route_risk_uses_only_deliveries_strictly_before_purchase(spark, tmp_path):
    delivered_at = NOON + timedelta(days=12)
    orders = [
        order("first", days_late=2),
        order("at once", bought=delivered_at),
        order("later", bought=MAY),
    ]
    items = [item("first"), item("first", 2), item("at once"), item("later")]
    data_dir = write_shop(
        tmp_path, SMALL_SHOP | {source.ORDERS: orders, source.ITEMS: items}
    )
    assert collect_sorted_rows(QUERIES["route_risk_as_of"](spark, data_dir)) == [
        ("at once", 1, "SP_SP", 0, 0, 0.07),
        ("first", 1, "SP_SP", 0, 0, 0.07),
        ("first", 2, "SP_SP", 0, 0, 0.07),
        ("later", 1, "SP_SP", 3, 2, 2 / 3),
    ]


def test_feature_drift_computes_wasserstein_distance(spark):
    schema = "constant double, same double, widened double"
    train_df = values(spark, schema, [(0.1, 1.0, -1.0), (0.1, 3.0, 1.0)] * 3)
    current_df = values(spark, schema, [(0.6, 3.0, -4.0), (0.6, 1.0, 4.0)])
    expected = [
        ("constant", 6, 2, 0.1, 0.6, 0, 0.5, None),
        ("same", 6, 2, 2, 2, 1, 0, 0),
        ("widened", 6, 2, 0, 0, 1, 3, 3),
    ]
    assert_same_rows(
        collect_sorted_rows(feature_drift(train_df, current_df, train_df.columns)),
        expected,
    )
