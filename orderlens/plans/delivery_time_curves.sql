-- Kaplan-Meier estimate per carrier and shipping mode; open lines leave at the latest delivery of the table.
, versions AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
), records AS (
  SELECT DISTINCT line_id, carrier, CAST(delivered_at AS DATE) AS delivered FROM deliveries
), timed AS (
  SELECT carrier, ship_mode, delivered,
    date_diff('day', CAST(order_date AS DATE), coalesce(delivered, (SELECT max(delivered) FROM records))) AS days
  FROM versions JOIN records USING (line_id)
  WHERE order_date IS NOT NULL
), counted AS (
  SELECT e.carrier, e.ship_mode, e.days,
    (SELECT count(*) FROM timed t WHERE t.carrier = e.carrier AND t.ship_mode = e.ship_mode AND t.days >= e.days) AS at_risk_lines,
    count(*) AS delivered_lines
  FROM timed e
  WHERE e.delivered IS NOT NULL AND e.days >= 0
  GROUP BY ALL
)
SELECT carrier, ship_mode, CAST(days AS INTEGER) AS days, at_risk_lines, delivered_lines,
  exp(sum(CASE WHEN at_risk_lines > delivered_lines THEN ln(1 - delivered_lines / at_risk_lines) ELSE -1e9 END)
    OVER (PARTITION BY carrier, ship_mode ORDER BY days)) AS undelivered_share
FROM counted
