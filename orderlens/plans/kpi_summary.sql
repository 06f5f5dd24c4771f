, main AS (
  SELECT coalesce(CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE), 0.0) AS rev, coalesce(CAST(SUM(CAST(profit AS DECIMAL(28,6))) AS DOUBLE), 0.0) AS profit,
    coalesce(SUM(CAST(quantity AS DECIMAL(28,6))), 0) AS units, avg(delivery_delay_days) AS delay,
    avg(is_late_delivery) AS late, median(profit_margin_pct) AS margin
  FROM fact 
), monthly AS (
  SELECT CAST(SUM(ms) AS DOUBLE) / count(*) AS mon FROM (
    SELECT order_year, order_month, coalesce(SUM(CAST(sales AS DECIMAL(28,6))), 0) AS ms FROM fact
    WHERE order_year IS NOT NULL AND order_month IS NOT NULL GROUP BY order_year, order_month
  ) 
)
SELECT (round_even((rev) * 100.0, 0) / 100.0 + 0.0) AS total_revenue, (round_even((mon) * 100.0, 0) / 100.0 + 0.0) AS avg_monthly_revenue, (round_even((profit) * 100.0, 0) / 100.0 + 0.0) AS total_profit,
  CAST(trunc(units) AS BIGINT) AS total_units_sold, (round_even((delay) * 10.0, 0) / 10.0 + 0.0) AS avg_delivery_delay_days,
  (round_even((late * 100.0) * 10.0, 0) / 10.0 + 0.0) AS late_delivery_rate_pct, (round_even((CAST(margin AS DOUBLE)) * 10.0, 0) / 10.0 + 0.0) AS avg_profit_margin_pct
FROM main LEFT JOIN monthly ON TRUE
