, g AS (
  SELECT product_name AS product, product_type AS category, SUM(CAST(sales AS DECIMAL(28,6))) AS rev FROM fact GROUP BY 1, 2
), r AS (
  SELECT *, (round((CAST(rev AS DOUBLE)) * 100.0) / 100.0 + 0.0) AS total_revenue FROM g
), c AS (
  SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product, category) AS rank,
    sum(rev) OVER (ORDER BY total_revenue DESC NULLS LAST, product, category ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    sum(rev) OVER () AS total
  FROM r
)
SELECT CAST(rank AS INTEGER) AS rank, product, category, total_revenue,
  (round((CAST(cum AS DOUBLE) * 100.0 / NULLIF(CAST(total AS DOUBLE), 0)) * 100.0) / 100.0 + 0.0) AS cumulative_share_pct
FROM c ORDER BY rank
