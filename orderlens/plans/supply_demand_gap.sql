, g AS (
  SELECT product_type, market, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS rev, CAST(SUM(CAST(quantity AS DECIMAL(28,6))) AS DOUBLE) AS units, avg(delivery_delay_days) AS d,
    avg(is_late_delivery) AS rate, (CAST(SUM(CAST(stockout_risk_score AS DECIMAL(28,6))) AS DOUBLE) / COUNT(stockout_risk_score)) AS r
  FROM fact GROUP BY 1, 2
)
SELECT product_type AS category, market AS region, (round((rev) * 100.0) / 100.0 + 0.0) AS total_revenue, (round((units) * 1.0) / 1.0 + 0.0) AS units_ordered,
  (round((d) * 10.0) / 10.0 + 0.0) AS avg_delay_days, (round((rate * 100.0) * 10.0) / 10.0 + 0.0) AS late_rate_pct, (round((r) * 1000.0) / 1000.0 + 0.0) AS avg_stockout_risk,
  CASE WHEN d > 5 AND r > 0.5 THEN 'CRITICAL — Intervene Now'
       WHEN d > 3 OR r > 0.5 THEN 'WARNING — Monitor Closely' ELSE 'STABLE' END AS supply_demand_status
FROM g ORDER BY avg_stockout_risk DESC NULLS LAST, avg_delay_days DESC NULLS LAST, category, region
