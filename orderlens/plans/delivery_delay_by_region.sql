SELECT market AS region, count(*) AS total_shipments, (round((avg(delivery_delay_days)) * 10.0) / 10.0 + 0.0) AS avg_delay_days,
  max(delivery_delay_days) AS max_delay_days, CAST(sum(is_late_delivery) AS BIGINT) AS late_deliveries,
  (round((avg(is_late_delivery) * 100.0) * 10.0) / 10.0 + 0.0) AS late_delivery_rate_pct, (round((CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE)) * 100.0) / 100.0 + 0.0) AS revenue_at_risk
FROM fact GROUP BY market ORDER BY late_delivery_rate_pct DESC NULLS LAST, region
