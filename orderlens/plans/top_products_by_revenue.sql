, g AS (
  SELECT product_name AS product, product_type AS category, count(*) AS order_count, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS rev,
    CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS units, avg(profit_margin_pct) AS margin FROM fact GROUP BY 1, 2
), t AS (SELECT CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS total FROM fact)
SELECT product, category, order_count, (round((rev) * 100.0) / 100.0 + 0.0) AS total_revenue, (round((units) * 1.0) / 1.0 + 0.0) AS total_units,
  (round((margin) * 10.0) / 10.0 + 0.0) AS avg_margin_pct, (round((rev * 100.0 / NULLIF(total, 0)) * 100.0) / 100.0 + 0.0) AS revenue_share_pct
FROM g CROSS JOIN t ORDER BY total_revenue DESC NULLS LAST, product, category LIMIT 10
