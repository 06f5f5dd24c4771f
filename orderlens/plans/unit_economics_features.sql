SELECT line_id, ingested_at, revenue_per_unit, profit_margin_pct FROM enriched
