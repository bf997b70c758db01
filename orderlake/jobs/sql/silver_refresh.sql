SELECT 'silver_geo_reference' AS table_name, count(*) AS row_count, count(geolocation_city) AS marked_rows
    FROM silver_geo_reference
UNION ALL SELECT 'silver_orders', count(*), count(*) FILTER (is_delayed = 1) FROM silver_orders
UNION ALL SELECT 'silver_products', count(*), count(*) FILTER (product_category_name = 'outros') FROM silver_products
UNION ALL SELECT 'silver_customers', count(*), count(geolocation_lat) FROM silver_customers
UNION ALL SELECT 'silver_sellers', count(*), count(geolocation_lat) FROM silver_sellers
UNION ALL SELECT 'silver_order_items', count(*), count(*) FILTER (total_value IS NULL) FROM silver_order_items
UNION ALL SELECT 'silver_payments', count(*), count(*) FILTER (payment_installments > 1) FROM silver_payments
UNION ALL SELECT 'silver_reviews', count(*), count(review_comment_message) FROM silver_reviews
