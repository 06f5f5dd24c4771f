, labelled AS (SELECT line_id, ingested_at, coalesce(stockout_risk_tier, 'None') AS tier_label FROM fact)
SELECT line_id, ingested_at, tier_label, CAST(dense_rank() OVER (ORDER BY tier_label COLLATE "binary") - 1 AS INTEGER) AS stockout_risk_tier_enc
FROM labelled
