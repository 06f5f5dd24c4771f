, g AS (
  SELECT order_year, order_month, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS s FROM fact
  WHERE order_year IS NOT NULL AND order_month IS NOT NULL GROUP BY 1, 2
)
SELECT a.order_year, a.order_month, (round((a.s) * 100.0) / 100.0 + 0.0) AS total_sales, (round((b.s) * 100.0) / 100.0 + 0.0) AS prior_year_sales,
  (round(((a.s - b.s) * 100.0 / NULLIF(b.s, 0)) * 10.0) / 10.0 + 0.0) AS yoy_growth_pct
FROM g a LEFT JOIN g b ON b.order_year = a.order_year - 1 AND b.order_month = a.order_month ORDER BY 1, 2
