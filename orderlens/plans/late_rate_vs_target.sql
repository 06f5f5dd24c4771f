, g AS (SELECT market, avg(is_late_delivery) * 100.0 AS rate, CAST(SUM(CAST(sales AS DECIMAL(28,6))) AS DOUBLE) AS rev FROM fact GROUP BY market)
SELECT CAST(row_number() OVER (ORDER BY (round((rate) * 10.0) / 10.0 + 0.0) DESC NULLS LAST, market) AS INTEGER) AS rank, market AS region,
  (round((rate) * 10.0) / 10.0 + 0.0) AS late_pct, (round((rev) * 100.0) / 100.0 + 0.0) AS revenue, (round((rate - 10.0) * 10.0) / 10.0 + 0.0) AS gap_to_target_pct, rate < 10.0 AS meets_target
FROM g ORDER BY rank
