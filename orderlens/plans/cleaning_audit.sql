SELECT 'rows_loaded' AS metric, CAST(NULL AS VARCHAR) AS "column", CAST((SELECT count(*) FROM raw) AS DOUBLE) AS value
UNION ALL SELECT 'columns_loaded', NULL, 19.0
UNION ALL SELECT 'duplicates_removed', NULL, CAST((SELECT count(*) FROM raw) - (SELECT count(*) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'rows_kept', NULL, CAST((SELECT count(*) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'nulls_filled', 'line_id', CAST((SELECT count(*) FILTER (WHERE line_id IS NULL) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'median', 'line_id', (SELECT CAST(median(CAST(line_id AS DOUBLE)) AS DOUBLE) FROM dedup)
UNION ALL SELECT 'nulls_filled', 'order_id', CAST((SELECT count(*) FILTER (WHERE order_id IS NULL) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'median', 'order_id', (SELECT CAST(median(CAST(order_id AS DOUBLE)) AS DOUBLE) FROM dedup)
UNION ALL SELECT 'nulls_filled', 'line_number', CAST((SELECT count(*) FILTER (WHERE line_number IS NULL) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'median', 'line_number', (SELECT CAST(median(CAST(line_number AS DOUBLE)) AS DOUBLE) FROM dedup)
UNION ALL SELECT 'nulls_filled', 'customer_id', CAST((SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'median', 'customer_id', (SELECT CAST(median(CAST(customer_id AS DOUBLE)) AS DOUBLE) FROM dedup)
UNION ALL SELECT 'nulls_filled', 'product_id', CAST((SELECT count(*) FILTER (WHERE product_id IS NULL) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'median', 'product_id', (SELECT CAST(median(CAST(product_id AS DOUBLE)) AS DOUBLE) FROM dedup)
UNION ALL SELECT 'nulls_filled', 'sales', CAST((SELECT count(*) FILTER (WHERE sales IS NULL) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'median', 'sales', (SELECT CAST(median(CAST(sales AS DOUBLE)) AS DOUBLE) FROM dedup)
UNION ALL SELECT 'nulls_filled', 'quantity', CAST((SELECT count(*) FILTER (WHERE quantity IS NULL) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'median', 'quantity', (SELECT CAST(median(CAST(quantity AS DOUBLE)) AS DOUBLE) FROM dedup)
UNION ALL SELECT 'nulls_filled', 'discount_rate', CAST((SELECT count(*) FILTER (WHERE discount_rate IS NULL) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'median', 'discount_rate', (SELECT CAST(median(CAST(discount_rate AS DOUBLE)) AS DOUBLE) FROM dedup)
UNION ALL SELECT 'nulls_filled', 'profit', CAST((SELECT count(*) FILTER (WHERE profit IS NULL) FROM dedup) AS DOUBLE)
UNION ALL SELECT 'median', 'profit', (SELECT CAST(median(CAST(profit AS DOUBLE)) AS DOUBLE) FROM dedup)
