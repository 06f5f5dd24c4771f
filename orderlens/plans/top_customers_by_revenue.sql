, c AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
    CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS units, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS rev
  FROM clean GROUP BY customer_id
), t AS (SELECT CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS total FROM clean)
SELECT customer_id, orders, lines, (round((units) * 1.0) / 1.0 + 0.0) AS total_units, (round((rev) * 100.0) / 100.0 + 0.0) AS total_revenue,
  (round((rev * 100.0 / NULLIF(total, 0)) * 100.0) / 100.0 + 0.0) AS revenue_share_pct
FROM c CROSS JOIN t ORDER BY total_revenue DESC NULLS LAST, customer_id LIMIT 20
