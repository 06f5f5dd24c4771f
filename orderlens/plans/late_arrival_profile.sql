, lagged AS (
  SELECT ingested_at, CAST(floor((epoch_us(ingested_at) - epoch_us(order_date)) / 86400000000.0) AS INTEGER) AS lag_days
  FROM parsed WHERE order_date IS NOT NULL
)
SELECT strftime(ingested_at, '%Y-%m') AS period, count(*) AS lines, max(lag_days) AS max_lag_days,
  count(*) FILTER (WHERE lag_days > 7) AS over_7_days, count(*) FILTER (WHERE lag_days > 30) AS over_30_days
FROM lagged GROUP BY 1 ORDER BY 1
