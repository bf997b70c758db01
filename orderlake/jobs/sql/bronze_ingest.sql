WITH counted AS (
    SELECT 'shop_geolocation' AS table_name, count(*) AS row_count, list_value(UNPACK(count(COLUMNS(*)))) AS filled
        FROM shop_geolocation
    UNION ALL SELECT 'shop_customers', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM shop_customers
    UNION ALL SELECT 'shop_sellers', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM shop_sellers
    UNION ALL SELECT 'shop_products', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM shop_products
    UNION ALL SELECT 'shop_orders', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM shop_orders
    UNION ALL SELECT 'shop_order_items', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM shop_order_items
    UNION ALL SELECT 'shop_order_payments', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM shop_order_payments
    UNION ALL SELECT 'shop_order_reviews', count(*), list_value(UNPACK(count(COLUMNS(*)))) FROM shop_order_reviews
)
SELECT table_name, row_count, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_cells,
    least(row_count, 1) AS ingestion_stamps, if(row_count > 0, 'written', 'empty') AS status
FROM counted
