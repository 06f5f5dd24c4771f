, g AS (
  SELECT order_month, (CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) / COUNT(sales)) AS m FROM fact WHERE order_month IS NOT NULL GROUP BY 1
), r AS (SELECT *, m / avg(m) OVER () AS ratio FROM g)
SELECT order_month AS month, strftime(make_date(2000, order_month, 1), '%b') AS month_name, (round((ratio * 100.0) * 10.0) / 10.0 + 0.0) AS index, (round(((round((ratio * 100.0) * 10.0) / 10.0 + 0.0) - 100.0) * 10.0) / 10.0 + 0.0) AS buffer_pct, CASE WHEN (round((ratio * 100.0) * 10.0) / 10.0 + 0.0) > 115.0 THEN 'Peak Demand' WHEN (round((ratio * 100.0) * 10.0) / 10.0 + 0.0) < 85.0 THEN 'Low Demand' ELSE 'Normal' END AS demand_tier
FROM r ORDER BY 1
