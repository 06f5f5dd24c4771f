SELECT strftime(c.order_date, '%Y-%m') AS period, p.department, count(*) AS lines,
  (round((CAST(SUM(CAST(c.sales AS DECIMAL(28,6))) AS DOUBLE)) * 100.0) / 100.0 + 0.0) AS total_sales, (round((CAST(SUM(CAST(c.quantity AS DECIMAL(28,6))) AS DOUBLE)) * 1.0) / 1.0 + 0.0) AS total_units
FROM clean c JOIN products p USING (product_id) WHERE c.order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
