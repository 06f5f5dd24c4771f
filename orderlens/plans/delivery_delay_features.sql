SELECT line_id, ingested_at, delivery_delay_days, is_late_delivery FROM enriched
