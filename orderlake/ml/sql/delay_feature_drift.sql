WITH sides AS (
    SELECT true AS is_train, * EXCLUDE (order_id, order_item_id, split, is_delayed, class_weight)
    FROM delay_training_set WHERE split = 'train'
    UNION ALL BY NAME
    SELECT false AS is_train, * EXCLUDE (order_id, order_item_id) FROM delay_features
), readings AS (
    UNPIVOT (SELECT is_train, COLUMNS(* EXCLUDE is_train)::DOUBLE FROM sides)
    ON COLUMNS(* EXCLUDE is_train) INTO NAME feature VALUE reading
), curves AS (
    SELECT *, lead(reading, 1, reading) OVER rising - reading AS step,
        count(*) FILTER (is_train) OVER rising / nullif(count(*) FILTER (is_train) OVER whole, 0)
        - count(*) FILTER (NOT is_train) OVER rising / nullif(count(*) FILTER (NOT is_train) OVER whole, 0) AS gap
    FROM readings
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY reading)
), names AS (
    SELECT unnest([
        'price', 'freight_value', 'product_weight_g', 'volume_cm3', 'distancia_km', 'densidade_prod',
        'dia_semana_compra', 'risk_route', 'risk_category', 'handling_time_h'
    ]) AS feature
)
SELECT feature, count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS current_rows,
    avg(reading) FILTER (is_train) AS train_mean, avg(reading) FILTER (NOT is_train) AS current_mean,
    stddev_pop(reading) FILTER (is_train) AS train_stddev, sum(abs(gap) * step) AS distance,
    distance / nullif(train_stddev, 0) AS drift
FROM names LEFT JOIN curves USING (feature)
GROUP BY feature
