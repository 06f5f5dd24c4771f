, g AS (
  SELECT product_type, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS rev, avg(delivery_delay_days) AS d, avg(stockout_risk_score) AS r FROM fact GROUP BY 1
), m AS (SELECT avg(rev) AS mrev, avg(d) AS md FROM g)
SELECT product_type AS category, (round((rev) * 100.0) / 100.0 + 0.0) AS revenue, (round((d) * 10.0) / 10.0 + 0.0) AS delay,
  CASE WHEN r <= -0.5 THEN 'Low' WHEN r <= 0.5 THEN 'Medium' WHEN r > 0.5 THEN 'High' END AS risk,
  coalesce(rev > mrev, false) AS high_revenue, coalesce(d > md, false) AS high_delay,
  coalesce(rev > mrev, false) AND coalesce(d > md, false) AS is_priority
FROM g CROSS JOIN m ORDER BY 1
