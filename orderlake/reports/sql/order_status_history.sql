WITH marked AS (
    SELECT *, row_number() OVER log = 1 OR order_status IS DISTINCT FROM (lag(order_status) OVER log) AS starts
    FROM silver_order_changes
    WINDOW log AS (PARTITION BY order_id ORDER BY change_id)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY order_id ORDER BY change_id)::INT AS period_number FROM marked
)
SELECT order_id, period_number, order_status, arg_min(changed_at, change_id) AS valid_from,
    lead(valid_from) OVER (PARTITION BY order_id ORDER BY period_number) AS valid_to, count(*) AS change_count
FROM numbered
GROUP BY order_id, period_number, order_status
