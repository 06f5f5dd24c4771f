SELECT ship_mode AS shipping_mode, count(*) AS total_orders, (round((avg(delivery_delay_days)) * 10.0) / 10.0 + 0.0) AS avg_delay_days,
  CAST(sum(is_late_delivery) AS BIGINT) AS late_count, (round((avg(is_late_delivery) * 100.0) * 10.0) / 10.0 + 0.0) AS on_time_failure_pct,
  (round((CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE)) * 100.0) / 100.0 + 0.0) AS total_revenue
FROM fact GROUP BY ship_mode ORDER BY on_time_failure_pct DESC NULLS LAST, shipping_mode
