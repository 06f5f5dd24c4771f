, d AS (
  SELECT CAST(order_date AS DATE) AS order_day,
    trim(coalesce(market, 'Unknown'), {WS}) AS market, sales
  FROM parsed WHERE order_date IS NOT NULL
)
SELECT order_day, market, count(*) AS lines, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS sales FROM d GROUP BY 1, 2 ORDER BY 1, 2
