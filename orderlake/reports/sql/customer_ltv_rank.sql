SELECT customer_unique_id, ltv, order_count, rank() OVER (ORDER BY ltv DESC) AS ltv_rank,
    sum(ltv) OVER (ORDER BY ltv DESC) / nullif(sum(ltv) OVER (), 0) AS cumulative_share
FROM lifetime_values
