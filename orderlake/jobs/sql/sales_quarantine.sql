SELECT i.order_id, order_item_id, price, freight_value,
    CASE
        WHEN o.order_id IS NULL THEN 'unknown_order'
        WHEN product_id IS NULL OR seller_id IS NULL OR customer_id IS NULL OR order_purchase_timestamp IS NULL
            THEN 'missing_value'
        WHEN year(order_purchase_timestamp) NOT BETWEEN 2016 AND 2020 THEN 'outside_calendar'
        WHEN product_id NOT IN (SELECT product_id FROM shop_products) THEN 'unknown_product'
        WHEN seller_id NOT IN (SELECT seller_id FROM shop_sellers) THEN 'unknown_seller'
        WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'unknown_customer'
        WHEN greatest(length(i.order_id), length(product_id), length(seller_id), length(customer_id)) > 50
            OR length(order_status) > 20 OR abs(price + freight_value) >= 100000000 THEN 'over_limit'
    END AS reason
FROM shop_order_items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
WHERE reason IS NOT NULL
