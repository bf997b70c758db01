"""Table schemas for the shop's operational database and its order change data capture (CDC) feed."""

from orderlake.table import Table

AMOUNT_TYPE = "decimal(10,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMPS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

# Statuses of orders that are paid but not yet delivered.
IN_TRANSIT_STATUSES = ("shipped", "processing", "invoiced")

PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

GEOLOCATION = Table(
    "shop_geolocation",
    {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
)
CUSTOMERS = Table(
    "shop_customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    key=("customer_id",),
)
SELLERS = Table(
    "shop_sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    key=("seller_id",),
)
PRODUCTS = Table(
    "shop_products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_length": "int",
        "product_description_length": "int",
        "product_photos_qty": "int",
        **dict.fromkeys(PRODUCT_MEASURES, "int"),
    },
    key=("product_id",),
)
ORDERS = Table(
    "shop_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMESTAMPS, TIMESTAMP_TYPE),
    },
    key=("order_id",),
)
ITEMS = Table(
    "shop_order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": TIMESTAMP_TYPE,
        "price": AMOUNT_TYPE,
        "freight_value": AMOUNT_TYPE,
    },
    key=("order_id", "order_item_id"),
)
PAYMENTS = Table(
    "shop_order_payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": AMOUNT_TYPE,
    },
    key=("order_id", "payment_sequential"),
)
REVIEWS = Table(
    "shop_order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": TIMESTAMP_TYPE,
        "review_answer_timestamp": TIMESTAMP_TYPE,
    },
    key=("review_id", "order_id"),
)
# One row per order version. The CDC feed stores the order timestamps as strings.
CHANGES = Table(
    "shop_order_changes",
    {
        "change_id": "bigint",
        **ORDERS.columns,
        **dict.fromkeys(ORDER_TIMESTAMPS, "string"),
        "changed_at": TIMESTAMP_TYPE,
        "ingestion_date": TIMESTAMP_TYPE,
    },
    key=("change_id",),
)

# Tables with address columns, keyed by column prefix.
PARTIES = {"customer": CUSTOMERS, "seller": SELLERS}
# (child, parent) pairs. Each foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (ITEMS, ORDERS),
    (ITEMS, PRODUCTS),
    (ITEMS, SELLERS),
    (PAYMENTS, ORDERS),
    (REVIEWS, ORDERS),
)
# The tables that the daily run extracts in full.
TABLES = (GEOLOCATION, CUSTOMERS, SELLERS, PRODUCTS, ORDERS, ITEMS, PAYMENTS, REVIEWS)
