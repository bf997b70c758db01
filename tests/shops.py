"""Factories for small e-commerce test datasets. All rows are synthetic, including the malformed text."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import source
from orderlake.plans.source import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    ORDER_TIMESTAMPS,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from orderlake.table import Table

NOON = datetime(2019, 3, 4, 12)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    source.AMOUNT_TYPE: pa.decimal128(10, 2),
    source.TIMESTAMP_TYPE: pa.timestamp("us"),
}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def values(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema such as 'id int, name string'."""
    table = Table("values", dict(column.split() for column in ddl.split(", ")))
    return make_dataframe(
        spark, table, (dict(zip(table.columns, row, strict=True)) for row in rows)
    )


def write_shop(data_dir: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write each source table as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in (*source.TABLES, source.CHANGES):
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def _make_record(table: Table, *fields: object) -> dict:
    return dict(zip(table.columns, fields, strict=True))


def _parse_amount(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def sighting(zip_prefix="01000", city="Tuva", state="SP", lat=-23.0, lng=-46.0) -> dict:
    return _make_record(source.GEOLOCATION, zip_prefix, lat, lng, city, state)


def customer(
    customer_id="c1", person="p1", zip_prefix="01000", city="Tuva", state="SP"
) -> dict:
    return _make_record(source.CUSTOMERS, customer_id, person, zip_prefix, city, state)


def seller(seller_id="s1", zip_prefix="01000", city="Tuva", state="SP") -> dict:
    return _make_record(source.SELLERS, seller_id, zip_prefix, city, state)


def product(
    product_id="g1", category="casa", weight=500, length=10, height=10, width=10
) -> dict:
    return _make_record(
        source.PRODUCTS, product_id, category, 20, 200, 1, weight, length, height, width
    )


def order(
    order_id="o1",
    customer_id="c1",
    status="delivered",
    bought=NOON,
    days_late=-1.0,
    **times,
) -> dict:
    """Build an order with estimated delivery ten days after purchase. ``days_late=None`` means undelivered."""
    estimated_delivery_at = bought + timedelta(days=10)
    delivered_at = (
        None if days_late is None else estimated_delivery_at + timedelta(days=days_late)
    )
    default_times = (
        bought,
        bought + timedelta(hours=1),
        bought + timedelta(hours=31),
        delivered_at,
        estimated_delivery_at,
    )
    return (
        _make_record(source.ORDERS, order_id, customer_id, status, *default_times)
        | times
    )


def item(
    order_id="o1",
    line=1,
    product_id="g1",
    seller_id="s1",
    price="100.00",
    freight="10.00",
) -> dict:
    return _make_record(
        source.ITEMS,
        order_id,
        line,
        product_id,
        seller_id,
        NOON,
        _parse_amount(price),
        _parse_amount(freight),
    )


def payment(
    order_id="o1", number=1, value="110.00", kind="bank_slip", installments=1
) -> dict:
    return _make_record(
        source.PAYMENTS, order_id, number, kind, installments, _parse_amount(value)
    )


def review(review_id="r1", order_id="o1", score=5, message=None, answered=NOON) -> dict:
    return _make_record(
        source.REVIEWS, review_id, order_id, score, None, message, answered, answered
    )


def change(change_id: int, version: Mapping, changed_at=NOON, ingested=None) -> dict:
    """Build a CDC record for an order version, with the order timestamps as strings."""
    timestamp_strings = {
        name: ts if isinstance(ts := version[name], str | None) else f"{ts:%F %T}"
        for name in ORDER_TIMESTAMPS
    }
    ingested = ingested or changed_at + timedelta(hours=20)
    return {
        **version,
        **timestamp_strings,
        "change_id": change_id,
        "changed_at": changed_at,
        "ingestion_date": ingested,
    }


def make_valid_tables() -> dict[Table, list[dict]]:
    """Return one valid row for each extracted source table."""
    factories = sighting, customer, seller, product, order, item, payment, review
    return {
        table: [factory()]
        for table, factory in zip(source.TABLES, factories, strict=True)
    }


_ZIPS = (
    "1000",
    "01000",
    "2000",
    "30000",
    "40000",
    "50000",
    "",
    " 1000",
    "01234-567",
    "s/n",
    None,
)
_CITIES = (
    "São Tuva - SP",
    "sao tuva",
    "SÃO  TUVA/sp",
    "ﬁgueira d'oeste",
    "Tuva, sp ",
    "sp",
    "",
    "x" * 120,
    None,
)
_STATES = ("SP", "RJ", "AM", "RS", "sp", "SP ", "XX", "", None)
_CATEGORIES = (
    "casa",
    "Casa - SP",
    "óptica/luz",
    'say "hi"\\',
    "outros",
    "",
    "y" * 101,
    None,
)
_MEASURES = (10, 1, 25, 300, 2_000_000_000, 0, -1, None)
_STATUSES = (
    "delivered",
    "shipped",
    "processing",
    "invoiced",
    "approved",
    "canceled",
    "Shipped",
    "z" * 21,
    None,
)
_AMOUNTS = ("19.90", "100.00", "7.35", "250.10", "0.00", "-19.90", "99999999.99", None)
_MESSAGES = (
    "Ótimo, chegou\r\nrápido!",
    "OTIMO 🙂 otimo",
    "não chegou. péssimo",
    "nan",
    "None",
    "NaN",
    "",
    " ",
    None,
)
_TIMESTAMP_STRINGS = (
    "",
    "n/d",
    "0000-00-00 00:00:00",
    "2020-02-30 10:15:00",
    " 2020-02-03 10:15:00",
    "2020-02-03 24:00:00",
)
# Dates near the calendar boundaries, the start of the holdout period, and two DST transitions in Brazil.
_DAYS = (
    "2018-10-28",
    "2019-02-10",
    "2015-12-31",
    "2020-01-01",
    "2020-06-30",
    "2020-07-01",
    "2020-10-31",
    "2020-12-31",
)


def make_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    """Generate tables with nulls, ties, duplicates, orphaned foreign keys and extreme values.

    The data is skewed: one hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)

    def choose_skewed(options):
        return options[0] if rng.random() < 1 / 3 else rng.choice(options)

    def make_ids(prefix: str, count: int, *extra_ids: str | None) -> list:
        return [*(f"{prefix}{number}" for number in range(count)), *extra_ids]

    def make_timestamp() -> datetime:
        return datetime.fromisoformat(choose_skewed(_DAYS)) + timedelta(
            hours=rng.choice((0, 0, 12, 24, 240, 264))
        )

    def make_order(order_id: str) -> dict:
        days_late = rng.choice((-11, -3, -0.04, 0, 1 - 1 / 86400, 1, 2.5, 14, None))
        row = order(
            order_id,
            choose_skewed(make_ids("c", 42, None)),
            choose_skewed(_STATUSES),
            make_timestamp(),
            days_late,
        )
        row[SHIPPED_AT] = row[APPROVED_AT] + timedelta(
            hours=rng.choice((-0.5, 0, 5.25, 30, 200))
        )
        nullable_columns = (
            PURCHASED_AT,
            APPROVED_AT,
            SHIPPED_AT,
            DELIVERED_AT,
            ESTIMATED_DELIVERY_AT,
        )
        return row | {name: None for name in nullable_columns if rng.random() < 0.07}

    def make_change(change_id: int) -> dict:
        row = make_order(choose_skewed(make_ids("o", 60, "new1", "new2", "o200")))
        row |= {
            name: rng.choice(_TIMESTAMP_STRINGS)
            for name in ORDER_TIMESTAMPS
            if rng.random() < 0.1
        }
        changed_at = NOON + timedelta(hours=rng.choice((0, 24, 120, 121, 144, 300)))
        return change(
            change_id * 100_000,
            row,
            changed_at,
            changed_at + timedelta(hours=rng.choice((1, 24, 25))),
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + [choose_skewed(rows) for _ in rows], 2 * len(rows))

    def make_coordinate() -> float | None:
        return rng.choice(
            (rng.uniform(-50, 5), rng.uniform(-50, 5), 0.0, float("nan"), None)
        )

    def make_address() -> tuple:
        return (
            choose_skewed((*_ZIPS, "99999", "60000")),
            choose_skewed(_CITIES),
            choose_skewed(_STATES),
        )

    order_ids = make_ids("o", 205)
    product_ids = make_ids("g", 30, "g" * 51)
    seller_ids = make_ids("s", 12)
    item_product_ids = [*product_ids, "G0", None]
    item_seller_ids = [*seller_ids[:-1], "S0", None]
    payment_types = ("card", "Card", "k" * 21, None)
    installments = (1, 0, 12, None)
    scores = (1, 2, 3, 4, 5, 5, 0, 10, None)
    geolocations = [
        sighting(
            choose_skewed(_ZIPS),
            rng.choice(_CITIES),
            choose_skewed(_STATES),
            make_coordinate(),
            make_coordinate(),
        )
        for _ in range(60)
    ]
    review_keys = dict.fromkeys(
        (f"r{number // 2}", choose_skewed(order_ids)) for number in range(300)
    )
    reviews = [
        review(
            *key,
            rng.choice(scores),
            choose_skewed(_MESSAGES),
            choose_skewed((make_timestamp(), None)),
        )
        for key in review_keys
    ]
    return {
        source.GEOLOCATION: with_duplicates(
            [*geolocations, sighting("60000", None, None, None, float("nan"))]
        ),
        source.CUSTOMERS: [
            customer(key, choose_skewed(make_ids("p", 25, "", None)), *make_address())
            for key in make_ids("c", 40)
        ],
        source.SELLERS: [seller(key, *make_address()) for key in seller_ids],
        source.PRODUCTS: [
            product(
                key,
                choose_skewed(_CATEGORIES),
                *(choose_skewed(_MEASURES) for _ in range(4)),
            )
            for key in product_ids
        ],
        source.ORDERS: [
            order("o0", "c0", days_late=2),
            *map(make_order, order_ids[1:200]),
        ],
        source.ITEMS: [
            item(
                choose_skewed(order_ids),
                line,
                choose_skewed(item_product_ids),
                choose_skewed(item_seller_ids),
                choose_skewed(_AMOUNTS),
                choose_skewed(_AMOUNTS),
            )
            for line in range(700)
        ],
        source.PAYMENTS: [
            payment(
                choose_skewed(order_ids),
                number,
                choose_skewed(_AMOUNTS),
                choose_skewed(payment_types),
                choose_skewed(installments),
            )
            for number in range(300)
        ],
        source.REVIEWS: with_duplicates(reviews),
        source.CHANGES: with_duplicates(
            [make_change(change_id) for change_id in range(300)]
        ),
    }
