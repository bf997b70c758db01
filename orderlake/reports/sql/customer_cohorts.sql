WITH bought AS (
    SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS bought_in,
        min(bought_in) OVER (PARTITION BY person) AS joined_in, price + freight_value AS item_value
    FROM shop_orders JOIN shop_customers USING (customer_id) JOIN shop_order_items USING (order_id)
    WHERE person IS NOT NULL AND bought_in IS NOT NULL
), sizes AS (
    SELECT joined_in, count(DISTINCT person) AS cohort_size FROM bought GROUP BY joined_in
), activity AS (
    SELECT joined_in, bought_in, count(DISTINCT person) AS active_people,
        coalesce(sum(item_value), 0)::DECIMAL(20, 2) AS revenue
    FROM bought GROUP BY joined_in, bought_in
)
SELECT strftime(joined_in, '%Y%m')::INT AS cohort, date_diff('month', joined_in, bought_in)::INT AS month_number,
    cohort_size, active_people, active_people / cohort_size AS retention, revenue,
    (sum(revenue) OVER (PARTITION BY joined_in ORDER BY bought_in))::DOUBLE / cohort_size AS ltv_per_person
FROM activity JOIN sizes USING (joined_in)
