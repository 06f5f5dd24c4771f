SELECT line_id, ingested_at,
  (CAST(('0x' || substr(md5(CAST(line_id AS VARCHAR) || ':42'), 1, 8)) AS BIGINT) % 5) = 0 AS is_test
FROM fact WHERE order_month IS NOT NULL AND order_quarter IS NOT NULL AND order_week IS NOT NULL AND order_year IS NOT NULL
