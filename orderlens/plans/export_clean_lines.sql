SELECT CAST(count(*) AS BIGINT) AS rows_written, 30 AS columns_written FROM enriched
