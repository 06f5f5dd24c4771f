SELECT p.product_type AS catalog_type, c.product_type AS line_type, count(*) AS lines
FROM clean c JOIN products p USING (product_id) WHERE p.product_type <> c.product_type GROUP BY 1, 2 ORDER BY 1, 2
