-- A text is a time if printing the parsed time gives the text back.
WITH changes AS (
    SELECT DISTINCT *,
        [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date] AS texts
    FROM shop_order_changes
), parsed AS (
    SELECT *,
        [CASE WHEN strftime(try_strptime(t, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = t
            THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END FOR t IN texts] AS times
    FROM changes
)
SELECT change_id, order_id, customer_id, order_status,
    times[1] AS order_purchase_timestamp, times[2] AS order_approved_at, times[3] AS order_delivered_carrier_date,
    times[4] AS order_delivered_customer_date, times[5] AS order_estimated_delivery_date,
    changed_at, ingestion_date, (list_count(texts) - list_count(times))::INT AS bad_times
FROM parsed
