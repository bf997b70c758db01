WITH seller_orders AS (
    SELECT seller_id, order_id, if(order_delivered_customer_date IS NULL, NULL, is_delayed) AS was_late,
        date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 3600e6 AS hours,
        sum(total_value) AS amount
    FROM silver_order_items
    JOIN silver_orders USING (order_id)
    GROUP BY ALL
), scores AS (
    SELECT seller_id, avg(review_score) AS score FROM seller_orders JOIN ratings USING (order_id) GROUP BY seller_id
)
SELECT seller_id, count(order_id) AS order_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS gmv,
    avg(was_late) AS delay_rate, median(hours) FILTER (hours >= 0) AS median_handling_h,
    any_value(score) AS average_score
FROM shop_sellers
LEFT JOIN seller_orders USING (seller_id)
LEFT JOIN scores USING (seller_id)
GROUP BY seller_id
