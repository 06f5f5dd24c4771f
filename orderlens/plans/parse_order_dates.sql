SELECT line_id, ingested_at, order_date, ship_date FROM parsed
