, bins AS (
  SELECT ship_mode, delivery_delay_days AS delay_days, count(*) AS lines FROM fact
  WHERE delivery_delay_days IS NOT NULL GROUP BY 1, 2
)
SELECT ship_mode, delay_days, lines, (round((lines * 100.0 / sum(lines) OVER (PARTITION BY ship_mode)) * 100.0) / 100.0 + 0.0) AS share_pct
FROM bins ORDER BY 1, 2
