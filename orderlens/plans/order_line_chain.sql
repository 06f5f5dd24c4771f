-- Reference chain for the order-line jobs, in DuckDB SQL: load with the missing-value
-- rule, drop copies, parse times, fill numeric gaps with medians, fill and trim text,
-- derive features, project the fact.  {WS} stands for the Unicode white-space characters.
raw AS (
  SELECT line_id, order_id, line_number, customer_id,
    CASE WHEN order_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE order_date END AS order_date, CASE WHEN ship_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE ship_date END AS ship_date, product_id,
    CASE WHEN product_name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE product_name END AS product_name, CASE WHEN product_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE product_type END AS product_type, CASE WHEN market IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE market END AS market, CASE WHEN country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE country END AS country, CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE city END AS city, CASE WHEN ship_mode IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE ship_mode END AS ship_mode,
    CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales, quantity, CASE WHEN isnan(discount_rate) THEN NULL ELSE discount_rate END AS discount_rate, CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit, ingested_at, CASE WHEN source_file IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE source_file END AS source_file
  FROM order_lines
),
dedup AS (SELECT DISTINCT * FROM raw),
parsed AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(trim(order_date, {WS}), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN coalesce(try_strptime(trim(order_date, {WS}), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(order_date, {WS}), '%m/%d/%Y %H:%M'), try_strptime(trim(order_date, {WS}), '%m/%d/%Y')) WHEN regexp_full_match(trim(order_date, {WS}), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(order_date, {WS}), '%Y-%m-%d %H:%M:%S') END AS order_date, CASE WHEN regexp_full_match(trim(ship_date, {WS}), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?') THEN coalesce(try_strptime(trim(ship_date, {WS}), '%m/%d/%Y %H:%M:%S'), try_strptime(trim(ship_date, {WS}), '%m/%d/%Y %H:%M'), try_strptime(trim(ship_date, {WS}), '%m/%d/%Y')) WHEN regexp_full_match(trim(ship_date, {WS}), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(ship_date, {WS}), '%Y-%m-%d %H:%M:%S') END AS ship_date) FROM dedup
),
med AS (
  SELECT CAST(median(sales) AS DOUBLE) AS m_sales, CAST(median(CAST(quantity AS DOUBLE)) AS DOUBLE) AS m_quantity,
         CAST(median(profit) AS DOUBLE) AS m_profit
  FROM dedup
),
trimmed AS (
  SELECT p.* REPLACE (trim(coalesce(product_name, 'Unknown'), {WS}) AS product_name, trim(coalesce(product_type, 'Unknown'), {WS}) AS product_type, trim(coalesce(market, 'Unknown'), {WS}) AS market, trim(coalesce(country, 'Unknown'), {WS}) AS country, trim(coalesce(city, 'Unknown'), {WS}) AS city, trim(coalesce(ship_mode, 'Unknown'), {WS}) AS ship_mode, trim(coalesce(source_file, 'Unknown'), {WS}) AS source_file) FROM parsed p
),
clean AS (
  SELECT line_id, order_id, line_number, customer_id, order_date, ship_date, product_id,
    product_name, product_type, market, country, city, ship_mode,
    coalesce(sales, m_sales) AS sales, coalesce(CAST(quantity AS DOUBLE), m_quantity) AS quantity,
    discount_rate, coalesce(profit, m_profit) AS profit, ingested_at, source_file
  FROM trimmed CROSS JOIN med
),
featured AS (
  SELECT *,
    CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
    CAST(quarter(order_date) AS INTEGER) AS order_quarter, CAST(weekofyear(order_date) AS INTEGER) AS order_week,
    CAST(isodow(order_date) - 1 AS INTEGER) AS order_dayofweek,
    CAST(floor((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0) AS INTEGER) AS delivery_delay_days
  FROM clean
),
stats AS (
  SELECT avg(quantity) AS mq, stddev_samp(quantity) AS sq, avg(sales) AS ms, stddev_samp(sales) AS ss FROM clean
),
scored AS (
  SELECT f.*,
    CASE WHEN delivery_delay_days > 3 THEN 1 ELSE 0 END AS is_late_delivery,
    sales / NULLIF(quantity, 0) AS revenue_per_unit,
    profit / NULLIF(sales, 0) * 100.0 AS profit_margin_pct,
    round_even(((quantity - mq) / NULLIF(sq, 0) - (sales - ms) / NULLIF(ss, 0)) * 1000.0, 0) / 1000.0 + 0.0 AS stockout_risk_score
  FROM featured f CROSS JOIN stats
),
enriched AS (
  SELECT line_id, order_id, line_number, customer_id, order_date, ship_date, product_id, product_name,
    product_type, market, country, city, ship_mode, sales, quantity, discount_rate, profit, ingested_at,
    source_file, order_year, order_month, order_quarter, order_week, order_dayofweek, delivery_delay_days,
    is_late_delivery, revenue_per_unit, profit_margin_pct, stockout_risk_score,
    CASE WHEN stockout_risk_score <= -0.5 THEN 'Low' WHEN stockout_risk_score <= 0.5 THEN 'Medium'
         WHEN stockout_risk_score > 0.5 THEN 'High' END AS stockout_risk_tier
  FROM scored
),
fact AS (
  SELECT line_id, ingested_at, order_date, product_type, product_name, market, ship_mode, sales, quantity,
    profit, delivery_delay_days, is_late_delivery, revenue_per_unit, profit_margin_pct, stockout_risk_score,
    stockout_risk_tier, order_year, order_month, order_quarter, order_week
  FROM enriched
)
