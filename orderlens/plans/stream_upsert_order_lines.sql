SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) AS rn FROM dedup) WHERE rn = 1
