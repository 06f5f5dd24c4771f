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
, k AS (
  SELECT (round_even((rev) * 100.0, 0) / 100.0 + 0.0) AS a, (round_even((mon) * 100.0, 0) / 100.0 + 0.0) AS b, CAST(CAST(trunc(units) AS BIGINT) AS DOUBLE) AS c,
    (round_even((late * 100.0) * 10.0, 0) / 10.0 + 0.0) AS d, (round_even((CAST(margin AS DOUBLE)) * 10.0, 0) / 10.0 + 0.0) AS e
  FROM main LEFT JOIN monthly ON TRUE
)
SELECT label, value, display FROM (
  SELECT 1 AS pos, 'Total Revenue' AS label, a AS value, CASE WHEN a >= 1000000 THEN '$' || printf('%.2f', (round((a / 1000000.0) * 100.0) / 100.0 + 0.0)) || 'M' ELSE '$' || printf('%.1f', (round((a / 1000.0) * 10.0) / 10.0 + 0.0)) || 'K' END AS display FROM k
  UNION ALL SELECT 2, 'Avg Monthly Revenue', b, CASE WHEN b >= 1000000 THEN '$' || printf('%.2f', (round((b / 1000000.0) * 100.0) / 100.0 + 0.0)) || 'M' ELSE '$' || printf('%.1f', (round((b / 1000.0) * 10.0) / 10.0 + 0.0)) || 'K' END FROM k
  UNION ALL SELECT 3, 'Units Sold', c, format('{:,d}', CAST(c AS BIGINT)) FROM k
  UNION ALL SELECT 4, 'Late Delivery Rate', d, printf('%.1f', (round((d) * 10.0) / 10.0 + 0.0)) || '%' FROM k
  UNION ALL SELECT 5, 'Avg Profit Margin', e, printf('%.1f', (round((e) * 10.0) / 10.0 + 0.0)) || '%' FROM k
) ORDER BY pos
