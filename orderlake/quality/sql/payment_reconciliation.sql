WITH bills AS (
    SELECT order_id, count(*) AS items, sum(total_value) AS amount FROM silver_order_items GROUP BY order_id
), receipts AS (
    SELECT order_id, sum(payment_value) AS amount FROM silver_payments GROUP BY order_id
)
SELECT order_id, coalesce(b.amount, 0)::DECIMAL(20, 2) AS billed, coalesce(r.amount, 0)::DECIMAL(20, 2) AS paid,
    (paid - billed)::DECIMAL(20, 2) AS difference,
    CASE WHEN items IS NULL THEN 'no_items' WHEN paid = 0 THEN 'no_payment' WHEN paid > billed
        THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM bills b
FULL JOIN receipts r USING (order_id)
WHERE difference <> 0
