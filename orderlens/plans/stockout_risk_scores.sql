SELECT line_id, ingested_at, stockout_risk_score, stockout_risk_tier FROM enriched
