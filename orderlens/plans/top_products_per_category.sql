, g AS (
  SELECT product_type AS category, product_name AS product, count(*) AS order_count, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS rev FROM fact GROUP BY 1, 2
), r AS (
  SELECT *, (round((rev) * 100.0) / 100.0 + 0.0) AS total_revenue,
    row_number() OVER (PARTITION BY category ORDER BY (round((rev) * 100.0) / 100.0 + 0.0) DESC NULLS LAST, product) AS rank,
    sum(rev) OVER (PARTITION BY category) AS cat FROM g
)
SELECT category, CAST(rank AS INTEGER) AS rank, product, order_count, total_revenue,
  (round((rev * 100.0 / NULLIF(cat, 0)) * 100.0) / 100.0 + 0.0) AS category_share_pct
FROM r WHERE rank <= 10 ORDER BY category, rank
