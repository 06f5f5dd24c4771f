, pdedup AS (SELECT DISTINCT * FROM partner_lines),
pconf AS (
  SELECT trim(coalesce(order_ref, 'Unknown'), {WS}) AS order_ref, line_no, order_date_utc AS order_date, ship_date,
    trim(coalesce(product_category, 'Unknown'), {WS}) AS product_type, trim(coalesce(item_name, 'Unknown'), {WS}) AS product_name,
    trim(coalesce(market, 'Unknown'), {WS}) AS market, trim(coalesce(ship_mode, 'Unknown'), {WS}) AS ship_mode,
    CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales, CAST(qty AS DOUBLE) AS quantity,
    CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit
  FROM pdedup
)
SELECT * FROM pconf
