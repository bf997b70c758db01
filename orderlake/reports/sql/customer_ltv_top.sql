SELECT row_number() OVER (ORDER BY ltv DESC, customer_unique_id)::INT AS position, *
FROM lifetime_values
QUALIFY position <= 100
