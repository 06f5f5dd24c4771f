-- One row per month of landing, over all distinct lines landed up to its end.
, landed AS (SELECT *, strftime(ingested_at, '%Y-%m') AS batch FROM dedup),
batches AS (SELECT batch, count(*) AS new_rows FROM landed GROUP BY batch),
so_far AS (
  SELECT b.batch, any_value(b.new_rows) AS new_rows, count(*) AS fact_rows, median(l.sales) AS sales_median,
    median(CAST(l.quantity AS DOUBLE)) AS quantity_median, median(l.profit) AS profit_median,
    CAST(sum(CAST(l.sales AS DECIMAL(28, 6))) AS DOUBLE) AS known_sales, count(*) - count(l.sales) AS gaps
  FROM batches b JOIN landed l ON l.batch <= b.batch
  GROUP BY b.batch
)
SELECT batch, new_rows, fact_rows, sales_median, quantity_median, profit_median, known_sales + gaps * sales_median AS total_sales
FROM so_far
