SELECT DISTINCT * FROM silver_reviews
