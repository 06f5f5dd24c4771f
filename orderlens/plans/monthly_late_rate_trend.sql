SELECT order_year, order_month, count(*) AS lines, (round((avg(delivery_delay_days)) * 10.0) / 10.0 + 0.0) AS avg_delay_days,
  CAST(sum(is_late_delivery) AS BIGINT) AS late_count, (round((sum(is_late_delivery) * 100.0 / count(*)) * 10.0) / 10.0 + 0.0) AS late_rate_pct
FROM fact WHERE order_year IS NOT NULL AND order_month IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
