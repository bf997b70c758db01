"""Test that approximate aggregates match exact results within their documented error bounds."""

from __future__ import annotations

from collections import Counter

import pytest

from orderlake.plans.source import PRODUCT_MEASURES
from orderlake.reports import estimates
from tests.comparing import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_percentile(estimate: float, sample: list, percentile: float) -> None:
    assert sum(value <= estimate for value in sample) >= (percentile - 0.5) / 100 * len(
        sample
    )
    assert sum(value >= estimate for value in sample) >= (
        99.5 - percentile
    ) / 100 * len(sample)


def test_approx_product_medians(spark, data_dir):
    rows = collect_sorted_rows(estimates.approx_product_medians(spark, data_dir))
    assert [column for column, *_ in rows] == sorted(PRODUCT_MEASURES)
    for column, positive_count, fill_count, median in rows:
        measures = [
            value
            for (value,) in fetch_sql_rows(
                data_dir, f"SELECT coalesce({column}, 0) FROM shop_products"
            )
        ]
        positive = [value for value in measures if value > 0]
        assert (positive_count, fill_count, median is None) == (
            len(positive),
            measures.count(0),
            not positive,
        )
        assert_near_percentile(median, positive, 50)


def test_approx_delivery_percentiles(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT if(grouping(customer_state) = 1, 'total', 'state'), customer_state, list(hours)
        FROM (
            SELECT *, floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 3600) AS hours
            FROM shop_orders
        )
        LEFT JOIN shop_customers USING (customer_id)
        WHERE hours IS NOT NULL GROUP BY ROLLUP (customer_state) HAVING count(*) > 0""",
    )
    hours_by_group = {(level, state): sample for level, state, sample in exact}
    rows = collect_sorted_rows(estimates.approx_delivery_percentiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        group: len(sample) for group, sample in hours_by_group.items()
    }
    for level, state, _, *actual in rows:
        assert actual == sorted(actual)
        for percentile, estimate in zip(estimates.PERCENTILES, actual, strict=True):
            assert_near_percentile(estimate, hours_by_group[level, state], percentile)


def test_approx_active_buyers(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT year(order_purchase_timestamp) AS ano, month(order_purchase_timestamp) AS mes,
            count(*), count(DISTINCT customer_unique_id)
        FROM shop_orders JOIN shop_customers USING (customer_id)
        WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
        GROUP BY ROLLUP (ano, mes) HAVING count(*) > 0""",
    )
    actual = {
        row[1:3]: row[3:]
        for row in collect_sorted_rows(estimates.approx_active_buyers(spark, data_dir))
    }
    assert actual == {
        (year, month): (orders, pytest.approx(buyers, rel=0.05, abs=2))
        for year, month, orders, buyers in exact
    }


def test_approx_dominant_sellers_and_products(spark, data_dir):
    rows = collect_sorted_rows(
        estimates.approx_dominant_sellers_products(spark, data_dir)
    )
    for entity in ("seller", "product"):
        ids = fetch_sql_rows(data_dir, f"SELECT {entity}_id FROM shop_order_items")
        exact_counts = Counter(key for (key,) in ids if key is not None)
        total = exact_counts.total()
        actual = {
            key: tuple(counts)
            for row_entity, key, *counts in rows
            if row_entity == entity
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * total
        } <= actual.keys()
        assert all(exact_counts[key] >= 0.005 * total for key in actual)
        assert actual == {
            key: (total, pytest.approx(exact_counts[key], abs=0.0025 * total))
            for key in actual
        }
