, g AS (
  SELECT order_year, order_month, product_type, SUM(CAST(sales AS DECIMAL(28,6))) AS s, CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS u
  FROM fact WHERE order_year IS NOT NULL AND order_month IS NOT NULL GROUP BY 1, 2, 3
), t AS (SELECT *, CAST(sum(s) OVER (PARTITION BY order_year, order_month) AS DOUBLE) AS mt FROM g)
SELECT printf('%04d-%02d', order_year, order_month) AS period, product_type AS category, (round((CAST(s AS DOUBLE)) * 100.0) / 100.0 + 0.0) AS total_sales,
  (round((u) * 1.0) / 1.0 + 0.0) AS total_units, (round((CAST(s AS DOUBLE) * 100.0 / NULLIF(mt, 0)) * 100.0) / 100.0 + 0.0) AS month_share_pct
FROM t ORDER BY 1, 2
