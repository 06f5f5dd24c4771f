SELECT line_id, ingested_at, coalesce(sales, m_sales) AS sales,
  coalesce(CAST(quantity AS DOUBLE), m_quantity) AS quantity, coalesce(profit, m_profit) AS profit
FROM dedup CROSS JOIN med
