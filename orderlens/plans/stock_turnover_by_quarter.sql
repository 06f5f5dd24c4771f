-- Every warehouse's stock is written out day by day, from its first known record to the end of the table.
, versions AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
), records AS (
  SELECT DISTINCT warehouse_id, product_id, stock_day, on_hand FROM stock_levels WHERE on_hand IS NOT NULL
), days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series((SELECT min(stock_day) FROM stock_levels)::TIMESTAMP, (SELECT max(stock_day) FROM stock_levels)::TIMESTAMP, INTERVAL 1 DAY) t(d)
), pairs AS (
  SELECT DISTINCT warehouse_id, product_id FROM records
), daily AS (
  SELECT p.warehouse_id, p.product_id, d.day, r.on_hand
  FROM (SELECT * FROM pairs, days) p
  JOIN days d ON d.day = p.day
  ASOF JOIN records r ON r.warehouse_id = p.warehouse_id AND r.product_id = p.product_id AND r.stock_day <= p.day
), known AS (
  SELECT product_id, day, sum(on_hand) AS on_hand, count(*) AS records, count(*) FILTER (on_hand <= 0) AS empty
  FROM daily GROUP BY ALL
), sold AS (
  SELECT product_id, CAST(order_date AS DATE) AS day, sum(CAST(quantity AS DECIMAL(28, 6))) AS units
  FROM versions WHERE order_date <= ingested_at GROUP BY ALL
)
SELECT product_id, CAST(date_trunc('quarter', day) AS DATE) AS quarter_start,
  CAST(sum(on_hand) AS DOUBLE) / count(*) AS avg_on_hand,
  CAST(sum(empty) AS DOUBLE) * 100 / sum(records) AS out_of_stock_pct,
  CAST(coalesce(sum(units), 0) AS DOUBLE) AS units_sold,
  CAST(coalesce(sum(units), 0) AS DOUBLE) / nullif(CAST(sum(on_hand) AS DOUBLE) / count(*), 0) AS turnover
FROM known LEFT JOIN sold USING (product_id, day)
GROUP BY ALL
