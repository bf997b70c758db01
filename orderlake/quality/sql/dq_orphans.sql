SELECT child_table, child_column, missing_key, count(*) AS child_rows
FROM (
    SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'shop_order_items', 'order_id', order_id
        FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'shop_order_items', 'product_id', product_id
        FROM shop_order_items ANTI JOIN shop_products USING (product_id)
    UNION ALL SELECT 'shop_order_items', 'seller_id', seller_id
        FROM shop_order_items ANTI JOIN shop_sellers USING (seller_id)
    UNION ALL SELECT 'shop_order_payments', 'order_id', order_id
        FROM shop_order_payments ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'shop_order_reviews', 'order_id', order_id
        FROM shop_order_reviews ANTI JOIN shop_orders USING (order_id)
) orphans(child_table, child_column, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
