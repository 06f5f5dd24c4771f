, g AS (
  SELECT order_year, order_month, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS s, CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS u, avg(profit_margin_pct) AS m
  FROM fact WHERE order_year IS NOT NULL GROUP BY order_year, order_month
), l AS (
  SELECT *, s - lag(s) OVER (ORDER BY order_year, order_month) AS d, lag(s) OVER (ORDER BY order_year, order_month) AS p FROM g
)
SELECT order_year AS order_year, order_month AS order_month, (round((s) * 100.0) / 100.0 + 0.0) AS total_sales, (round((u) * 1.0) / 1.0 + 0.0) AS total_units, (round((m) * 10.0) / 10.0 + 0.0) AS avg_margin_pct,
  (round((d) * 100.0) / 100.0 + 0.0) AS mom_sales_variance, (round((d / NULLIF(p, 0) * 100.0) * 10.0) / 10.0 + 0.0) AS mom_growth_pct
FROM l ORDER BY 1, 2
