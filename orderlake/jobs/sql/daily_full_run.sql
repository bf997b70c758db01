SELECT 'bronze' AS layer, table_name, row_count FROM bronze_ingest
UNION ALL SELECT 'silver', table_name, row_count FROM silver_refresh
UNION ALL SELECT 'gold', table_name, row_count FROM gold_refresh
UNION ALL SELECT 'gold', 'fato_previsoes_logistica', count(DISTINCT order_id) FROM delay_features
