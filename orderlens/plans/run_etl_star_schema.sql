SELECT 'fact_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact
UNION ALL SELECT 'dim_product', count(DISTINCT product_type) FROM clean
UNION ALL SELECT 'dim_region', count(DISTINCT market) FROM clean
UNION ALL SELECT 'dim_date', count(DISTINCT order_date) FROM clean
