SELECT line_id, ingested_at, order_year, order_month, order_quarter, order_week, order_dayofweek FROM enriched
