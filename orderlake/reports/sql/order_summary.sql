SELECT o.order_id, i.*, p.*, r.*, o.is_delayed
FROM silver_orders o,
LATERAL (
    SELECT count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
        coalesce(sum(total_value), 0)::DECIMAL(20, 2) AS order_value
    FROM silver_order_items WHERE order_id = o.order_id
) i,
LATERAL (
    SELECT count(*) AS payment_count, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid_value
    FROM silver_payments WHERE order_id = o.order_id
) p,
LATERAL (SELECT count(*) AS review_count, avg(review_score) AS average_score FROM ratings WHERE order_id = o.order_id) r
