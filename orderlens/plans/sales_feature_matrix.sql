, labelled AS (SELECT *, coalesce(stockout_risk_tier, 'None') AS tier_label FROM fact),
enc AS (SELECT *, dense_rank() OVER (ORDER BY tier_label COLLATE "binary") - 1 AS code FROM labelled)
SELECT line_id, ingested_at, CAST(order_month AS DOUBLE) AS order_month, CAST(order_quarter AS DOUBLE) AS order_quarter,
  CAST(order_week AS DOUBLE) AS order_week, CAST(order_year AS DOUBLE) AS order_year,
  CAST(code AS DOUBLE) AS stockout_risk_tier_enc, sales AS label
FROM enc WHERE order_month IS NOT NULL AND order_quarter IS NOT NULL AND order_week IS NOT NULL AND order_year IS NOT NULL
