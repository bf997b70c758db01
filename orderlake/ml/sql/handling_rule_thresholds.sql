WITH scored AS (
    SELECT is_delayed, if(micros < 0, 24, micros // 3600000000) AS score
    FROM (SELECT *, date_diff('microsecond', order_approved_at, order_delivered_carrier_date) AS micros
        FROM silver_orders)
    WHERE micros IS NOT NULL AND order_delivered_customer_date IS NOT NULL
), cells AS (
    SELECT score AS threshold_h,
        (sum(sum(is_delayed)) OVER falling)::BIGINT AS tp, (sum(sum(1 - is_delayed)) OVER falling)::BIGINT AS fp,
        (sum(sum(is_delayed)) OVER () - tp)::BIGINT AS fn, (sum(sum(1 - is_delayed)) OVER () - fp)::BIGINT AS tn
    FROM scored
    GROUP BY score
    WINDOW falling AS (ORDER BY score DESC)
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / (tp + fp) AS precision_late,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_late, 2 * tp / (2 * tp + fp + fn) AS f1_late,
    row_number() OVER (ORDER BY f1_late DESC, threshold_h) = 1 AS is_best
FROM cells
