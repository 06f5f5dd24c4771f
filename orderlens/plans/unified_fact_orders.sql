, pdedup AS (SELECT DISTINCT * FROM partner_lines),
pconf AS (
  SELECT trim(coalesce(order_ref, 'Unknown'), {WS}) AS order_ref, line_no, order_date_utc AS order_date, ship_date,
    trim(coalesce(product_category, 'Unknown'), {WS}) AS product_type, trim(coalesce(item_name, 'Unknown'), {WS}) AS product_name,
    trim(coalesce(market, 'Unknown'), {WS}) AS market, trim(coalesce(ship_mode, 'Unknown'), {WS}) AS ship_mode,
    CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales, CAST(qty AS DOUBLE) AS quantity,
    CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit
  FROM pdedup
)
, u AS (
  SELECT 'own' AS source, CAST(line_id AS VARCHAR) || '@' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f') AS line_ref,
    order_date, ship_date, product_type, market, ship_mode, sales, CAST(quantity AS DOUBLE) AS quantity, profit FROM trimmed
  UNION ALL
  SELECT 'partner', order_ref || '/' || CAST(line_no AS VARCHAR), order_date, ship_date, product_type, market, ship_mode,
    sales, quantity, profit FROM pconf
), um AS (SELECT CAST(median(sales) AS DOUBLE) AS a, CAST(median(quantity) AS DOUBLE) AS b, CAST(median(profit) AS DOUBLE) AS c FROM u),
uf AS (SELECT u.* REPLACE (coalesce(sales, a) AS sales, coalesce(quantity, b) AS quantity, coalesce(profit, c) AS profit) FROM u CROSS JOIN um),
us AS (SELECT avg(quantity) AS mq, stddev_samp(quantity) AS sq, avg(sales) AS ms, stddev_samp(sales) AS ss FROM uf),
ue AS (
  SELECT uf.*, CAST(floor((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0) AS INTEGER) AS delivery_delay_days,
    profit / NULLIF(sales, 0) * 100.0 AS profit_margin_pct,
    round_even(((quantity - mq) / NULLIF(sq, 0) - (sales - ms) / NULLIF(ss, 0)) * 1000.0, 0) / 1000.0 + 0.0 AS stockout_risk_score
  FROM uf CROSS JOIN us
)
SELECT source, line_ref, order_date, product_type, market, ship_mode, sales, quantity, profit, delivery_delay_days,
  CASE WHEN delivery_delay_days > 3 THEN 1 ELSE 0 END AS is_late_delivery, profit_margin_pct, stockout_risk_score,
  CASE WHEN stockout_risk_score <= -0.5 THEN 'Low' WHEN stockout_risk_score <= 0.5 THEN 'Medium'
       WHEN stockout_risk_score > 0.5 THEN 'High' END AS stockout_risk_tier,
  CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
FROM ue
