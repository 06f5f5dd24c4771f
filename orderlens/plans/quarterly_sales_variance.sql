, g AS (
  SELECT order_year, order_quarter, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS s, CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS u, avg(profit_margin_pct) AS m
  FROM fact WHERE order_year IS NOT NULL GROUP BY order_year, order_quarter
), l AS (
  SELECT *, s - lag(s) OVER (ORDER BY order_year, order_quarter) AS d, lag(s) OVER (ORDER BY order_year, order_quarter) AS p FROM g
)
SELECT order_year AS year, order_quarter AS quarter, (round((s) * 100.0) / 100.0 + 0.0) AS actual_sales, (round((u) * 1.0) / 1.0 + 0.0) AS units_sold, (round((m) * 10.0) / 10.0 + 0.0) AS avg_margin_pct,
  (round((d) * 100.0) / 100.0 + 0.0) AS qoq_variance, (round((d / NULLIF(p, 0) * 100.0) * 10.0) / 10.0 + 0.0) AS qoq_growth_pct
FROM l ORDER BY 1, 2
