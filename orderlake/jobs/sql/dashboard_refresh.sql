SELECT 'executive' AS dashboard, 'executive_kpis' AS table_name, count(*) AS row_count FROM executive_kpis
UNION ALL SELECT 'executive', 'gmv_by_month', count(*) FROM gmv_by_month
UNION ALL SELECT 'executive', 'average_ticket_by_month', count(*) FROM average_ticket_by_month
UNION ALL SELECT 'logistics', 'delay_rate_by_month', count(*) FROM delay_rate_by_month
UNION ALL SELECT 'logistics', 'sla_by_region', count(*) FROM sla_by_region
UNION ALL SELECT 'logistics', 'worst_delay_states', count(*) FROM worst_delay_states
UNION ALL SELECT 'logistics', 'freight_by_state', count(*) FROM freight_by_state
UNION ALL SELECT 'logistics', 'delivery_time_by_city', count(*) FROM delivery_time_by_city
UNION ALL SELECT 'revenue', 'category_pareto', count(*) FROM category_pareto
UNION ALL SELECT 'revenue', 'strategic_categories', count(*) FROM strategic_categories
UNION ALL SELECT 'revenue', 'customer_ltv_top', count(*) FROM customer_ltv_top
UNION ALL SELECT 'satisfaction', 'rating_distribution', count(*) FROM rating_distribution
UNION ALL SELECT 'satisfaction', 'delay_vs_rating', count(*) FROM delay_vs_rating
UNION ALL SELECT 'satisfaction', 'delay_rating_correlation', count(*) FROM delay_rating_correlation
UNION ALL SELECT 'satisfaction', 'worst_rated_categories', count(*) FROM worst_rated_categories
UNION ALL SELECT 'satisfaction', 'comment_terms', count(*) FROM comment_terms
