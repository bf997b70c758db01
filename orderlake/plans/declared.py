"""Warehouse schemas for the gold tables, and row-level validation of their constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, length, lit, when

from orderlake.plans import gold, source
from orderlake.table import Table

# Maximum length in characters for each string column, shared across tables.
WIDTHS = {
    **dict.fromkeys(
        ("order_id", "product_id", "seller_id", "review_id"), gold.MAX_ID_LENGTH
    ),
    **dict.fromkeys(("customer_id", "customer_unique_id"), gold.MAX_ID_LENGTH),
    **dict.fromkeys(
        ("order_status", "payment_type", "regiao", "nome_dia"), gold.MAX_LABEL_LENGTH
    ),
    **dict.fromkeys(("city_final", "product_category_name", "feature"), 100),
    **dict.fromkeys(("customer_state", "seller_state"), 2),
    "location_full": 255,
}


def _declare_table(table: Table, **overrides: object) -> Table:
    widths = {name: WIDTHS[name] for name in table.columns if name in WIDTHS}
    return replace(
        table,
        **{
            "partition": None,
            "widths": widths,
            "required": gold.REQUIRED_COLUMNS.get(table, ()),
            **overrides,
        },
    )


CALENDAR = _declare_table(gold.CALENDAR, required=tuple(gold.CALENDAR.columns))
CUSTOMERS = _declare_table(gold.CUSTOMERS)
PRODUCTS = _declare_table(gold.PRODUCTS)
SELLERS = _declare_table(gold.SELLERS)
SALES = _declare_table(
    gold.SALES,
    references={
        "fk_data_venda": CALENDAR,
        "product_id": PRODUCTS,
        "seller_id": SELLERS,
        "customer_id": CUSTOMERS,
    },
)
PAYMENTS = _declare_table(gold.PAYMENTS)
REVIEWS = _declare_table(gold.REVIEWS, columns=source.REVIEWS.columns)
PREDICTIONS = _declare_table(gold.PREDICTIONS)
FEATURE_IMPORTANCE = _declare_table(gold.FEATURE_IMPORTANCE)
# Only the id has a length limit, so a critical order is rejected if and only if its prediction is.
CRITICAL_ORDERS = _declare_table(gold.CRITICAL_ORDERS, widths=PREDICTIONS.widths)

# Referenced tables come first.
STAR_TABLES = (CALENDAR, CUSTOMERS, PRODUCTS, SELLERS, SALES, PAYMENTS, REVIEWS)
MODEL_TABLES = (PREDICTIONS, FEATURE_IMPORTANCE, CRITICAL_ORDERS)


def get_rejects_table(table: Table) -> Table:
    """Return the table for rejected rows: all original columns plus ``reason`` and the offending ``column_name``."""
    return Table(
        f"{table.name}_rejects",
        {**table.columns, "reason": "string", "column_name": "string"},
        table.key,
    )


def validate_constraints(
    table: Table,
    df: DataFrame,
    duplicate_keys: DataFrame,
    rejects_by_table: Mapping[Table, DataFrame],
) -> DataFrame:
    """Add ``reason`` and ``column_name`` for each row's first constraint violation; both are null for valid rows.

    The reasons, in priority order, are 'too_long', 'refused_parent' (the row references a rejected row in
    ``rejects_by_table``), 'missing_value' and 'repeated_key'. All rows with a duplicate key are rejected,
    since there is no basis for preferring one.
    """
    key = list(table.key)
    df = table.conform(df).join(
        duplicate_keys.select(*key, lit(True).alias("is_repeated")), key, "left"
    )
    for name, parent in table.references.items():
        rejected_parent_keys = rejects_by_table[parent].select(
            col(*parent.key).alias(name), lit(True).alias(f"refused_{name}")
        )
        df = df.join(rejected_parent_keys.distinct(), name, "left")
    violations = [
        *(
            ("too_long", name, length(name) > width)
            for name, width in table.widths.items()
        ),
        *(
            ("refused_parent", name, col(f"refused_{name}"))
            for name in table.references
        ),
        *(("missing_value", name, isnull(name)) for name in table.not_null),
        ("repeated_key", key[0], col("is_repeated")),
    ]
    return df.select(
        *table.columns,
        coalesce(
            *(when(condition, reason) for reason, _, condition in violations)
        ).alias("reason"),
        coalesce(*(when(condition, name) for _, name, condition in violations)).alias(
            "column_name"
        ),
    )
