, l AS (
  SELECT product_id, count(*) AS n, SUM(CAST(quantity AS DECIMAL(28,6))) AS u, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS s FROM clean GROUP BY 1
)
SELECT p.product_id, p.product_name, p.product_type, p.department, CAST(coalesce(l.n, 0) AS BIGINT) AS lines,
  coalesce(CAST(l.u AS DOUBLE), 0.0) AS units, coalesce((round((l.s) * 100.0) / 100.0 + 0.0), 0.0) AS total_sales
FROM products p LEFT JOIN l USING (product_id) ORDER BY 1
