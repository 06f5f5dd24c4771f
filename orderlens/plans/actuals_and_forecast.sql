, series AS (
  SELECT order_year, order_month, CAST(s AS DOUBLE) AS sales, printf('%04d-%02d', order_year, order_month) AS period,
    CAST(row_number() OVER (ORDER BY order_year, order_month) - 1 AS INTEGER) AS t,
    CAST(s * 1000000 AS HUGEINT) AS y
  FROM (
    SELECT order_year, order_month, coalesce(SUM(CAST(sales AS DECIMAL(28,6))), 0) AS s FROM fact
    WHERE order_year IS NOT NULL AND order_month IS NOT NULL GROUP BY order_year, order_month
  )
), sums AS (
  SELECT count(*) AS n, CAST(sum(t) AS HUGEINT) AS st, CAST(sum(CAST(t AS BIGINT) * t) AS HUGEINT) AS stt,
    sum(y) AS sy, sum(y * t) AS sty, max(order_year * 100 + order_month) AS last_ym
  FROM series 
), fit AS (
  SELECT n, last_ym,
    CASE WHEN n = 1 THEN 0.0 ELSE (CASE WHEN n * sty - st * sy < 0 THEN -CAST(-(n * sty - st * sy) AS DOUBLE) ELSE CAST(n * sty - st * sy AS DOUBLE) END) / (CASE WHEN n * stt - st * st < 0 THEN -CAST(-(n * stt - st * st) AS DOUBLE) ELSE CAST(n * stt - st * st AS DOUBLE) END) / 1000000.0 END AS slope,
    sy, st
  FROM sums
), line AS (
  SELECT n, last_ym, slope, ((CASE WHEN sy < 0 THEN -CAST(-(sy) AS DOUBLE) ELSE CAST(sy AS DOUBLE) END) / 1000000.0 - slope * (CASE WHEN st < 0 THEN -CAST(-(st) AS DOUBLE) ELSE CAST(st AS DOUBLE) END)) / CAST(n AS DOUBLE) AS intercept FROM fit
)
, steps AS (SELECT n, last_ym, slope, intercept, h FROM line CROSS JOIN range(1, 7) r(h))
SELECT period, sales AS actual_sales, CAST(NULL AS DOUBLE) AS forecast_sales FROM series
UNION ALL
SELECT strftime(make_date(last_ym // 100, last_ym % 100, 1) + to_months(CAST(h AS INTEGER)), '%Y-%m'), CAST(NULL AS DOUBLE),
  (round_even((intercept + slope * (n - 1 + h)) * 100.0, 0) / 100.0 + 0.0) FROM steps
ORDER BY 1
