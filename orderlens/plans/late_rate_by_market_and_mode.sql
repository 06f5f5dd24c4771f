SELECT market, ship_mode, count(*) AS lines, (round((avg(delivery_delay_days)) * 10.0) / 10.0 + 0.0) AS avg_delay_days,
  CAST(sum(is_late_delivery) AS BIGINT) AS late_count, (round((sum(is_late_delivery) * 100.0 / count(*)) * 10.0) / 10.0 + 0.0) AS late_rate_pct,
  (round((CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE)) * 100.0) / 100.0 + 0.0) AS total_revenue
FROM fact GROUP BY market, ship_mode ORDER BY market, ship_mode
