, r AS (SELECT product_type AS category, count(*) AS total_orders, (round((CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE)) * 100.0) / 100.0 + 0.0) AS total_revenue,
  (round(((CAST(SUM(CAST(stockout_risk_score AS DECIMAL(28,6))) AS DOUBLE) / COUNT(stockout_risk_score))) * 1000.0) / 1000.0 + 0.0) AS avg_stockout_risk,
  CAST(SUM(CASE WHEN stockout_risk_tier = 'High' THEN 1 ELSE 0 END) AS BIGINT) AS high_risk_orders,
  (round((SUM(CASE WHEN stockout_risk_tier = 'High' THEN 1 ELSE 0 END) * 100.0 / count(*)) * 10.0) / 10.0 + 0.0) AS high_risk_pct
FROM fact GROUP BY product_type ORDER BY avg_stockout_risk DESC NULLS LAST, category)
SELECT CAST(row_number() OVER (ORDER BY avg_stockout_risk DESC NULLS LAST, category) AS INTEGER) AS rank, category,
  avg_stockout_risk AS risk, total_orders AS orders, high_risk_pct FROM r ORDER BY rank
