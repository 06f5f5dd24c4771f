, g AS (
  SELECT product_type, order_month, (CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) / COUNT(sales)) AS m FROM fact WHERE order_month IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, m / avg(m) OVER (PARTITION BY product_type) AS ratio FROM g)
SELECT product_type AS category, order_month AS month, (round((m) * 100.0) / 100.0 + 0.0) AS avg_sales, (round((ratio * 100.0) * 10.0) / 10.0 + 0.0) AS seasonality_index,
  CASE WHEN ratio > 1.15 THEN 'Peak Demand' WHEN ratio < 0.85 THEN 'Low Demand' ELSE 'Normal' END AS demand_tier
FROM r ORDER BY 1, 2
