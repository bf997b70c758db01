WITH keys AS (
    SELECT 'shop_geolocation' AS table_name, count(*) AS copies FROM shop_geolocation g GROUP BY g
    UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers GROUP BY customer_id
    UNION ALL SELECT 'shop_sellers', count(*) FROM shop_sellers GROUP BY seller_id
    UNION ALL SELECT 'shop_products', count(*) FROM shop_products GROUP BY product_id
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders GROUP BY order_id
    UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items GROUP BY order_id, order_item_id
    UNION ALL SELECT 'shop_order_payments', count(*) FROM shop_order_payments GROUP BY order_id, payment_sequential
    UNION ALL SELECT 'shop_order_reviews', count(*) FROM shop_order_reviews GROUP BY review_id, order_id
    UNION ALL SELECT 'shop_order_changes', count(*) FROM shop_order_changes GROUP BY change_id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, coalesce(max(copies), 0) AS max_rows
FROM (SELECT table_name FROM bronze_ingest UNION ALL SELECT 'shop_order_changes')
LEFT JOIN keys USING (table_name)
GROUP BY table_name
