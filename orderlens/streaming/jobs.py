"""Streaming jobs over the order-line files of a data folder; each returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.order_lines import order_lines_path
from orderlens.streaming import aggregates, bronze, upsert


def stream_ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze table after landing every available file: all line versions, copies kept once."""
    return bronze.read_bronze(spark, bronze.ingest_stream(spark, order_lines_path(data_dir)))


def stream_upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-lines table after merging every available batch."""
    return upsert.read_current_lines(spark, upsert.upsert_stream(spark, order_lines_path(data_dir)))


def stream_daily_sales_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily lines and sales per market after landing every available file."""
    location = aggregates.daily_sales_stream(spark, order_lines_path(data_dir))
    return aggregates.read_daily_sales(spark, location).orderBy("order_day", "market")


def stream_monthly_sales_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per market, published once the order-time watermark closes the month."""
    location = aggregates.monthly_sales_watermarked(spark, order_lines_path(data_dir))
    months = spark.read.schema(aggregates.FINAL_MONTHS).parquet(location)
    return months.select("month", "market", "lines", "sales").orderBy("month", "market")
