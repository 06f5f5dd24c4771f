, series AS (
  SELECT product_type, order_year, order_month, CAST(s AS DOUBLE) AS sales, printf('%04d-%02d', order_year, order_month) AS period,
    CAST(row_number() OVER (PARTITION BY product_type ORDER BY order_year, order_month) - 1 AS INTEGER) AS t,
    CAST(s * 1000000 AS HUGEINT) AS y
  FROM (
    SELECT product_type, order_year, order_month, coalesce(SUM(CAST(sales AS DECIMAL(28,6))), 0) AS s FROM fact
    WHERE order_year IS NOT NULL AND order_month IS NOT NULL GROUP BY product_type, order_year, order_month
  )
), sums AS (
  SELECT product_type, count(*) AS n, CAST(sum(t) AS HUGEINT) AS st, CAST(sum(CAST(t AS BIGINT) * t) AS HUGEINT) AS stt,
    sum(y) AS sy, sum(y * t) AS sty, max(order_year * 100 + order_month) AS last_ym
  FROM series GROUP BY product_type
), fit AS (
  SELECT product_type, n, last_ym,
    CASE WHEN n = 1 THEN 0.0 ELSE (CASE WHEN n * sty - st * sy < 0 THEN -CAST(-(n * sty - st * sy) AS DOUBLE) ELSE CAST(n * sty - st * sy AS DOUBLE) END) / (CASE WHEN n * stt - st * st < 0 THEN -CAST(-(n * stt - st * st) AS DOUBLE) ELSE CAST(n * stt - st * st AS DOUBLE) END) / 1000000.0 END AS slope,
    sy, st
  FROM sums
), line AS (
  SELECT product_type, n, last_ym, slope, ((CASE WHEN sy < 0 THEN -CAST(-(sy) AS DOUBLE) ELSE CAST(sy AS DOUBLE) END) / 1000000.0 - slope * (CASE WHEN st < 0 THEN -CAST(-(st) AS DOUBLE) ELSE CAST(st AS DOUBLE) END)) / CAST(n AS DOUBLE) AS intercept FROM fit
)
, resid AS (
  SELECT s.product_type, s.sales, s.sales - (l.intercept + l.slope * s.t) AS r,
    s.sales - avg(s.sales) OVER (PARTITION BY s.product_type) AS dev
  FROM series s JOIN line l USING (product_type)
), m AS (
  SELECT product_type, count(*) AS k, avg(abs(r)) AS mae, sum(r * r) AS ssr, sum(dev * dev) AS sst FROM resid GROUP BY product_type
)
SELECT l.product_type AS category, CAST(l.n AS INTEGER) AS months, l.slope, l.intercept, (round_even((m.mae) * 100.0, 0) / 100.0 + 0.0) AS mae,
  (round_even((CASE WHEN m.k >= 2 AND m.sst > 0 THEN 1.0 - m.ssr / m.sst END) * 1000.0, 0) / 1000.0 + 0.0) AS r2
FROM line l JOIN m USING (product_type) ORDER BY 1
