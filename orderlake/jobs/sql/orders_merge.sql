WITH final AS (
    SELECT * EXCLUDE (change_id, changed_at, ingestion_date, bad_times) FROM newest_changes
    UNION ALL
    SELECT * FROM silver_orders ANTI JOIN shop_order_changes USING (order_id)
), different AS (
    SELECT * FROM final EXCEPT SELECT * FROM silver_orders
)
SELECT *,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'inserted'
        WHEN order_id IN (SELECT order_id FROM different) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM final
