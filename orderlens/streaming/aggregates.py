"""Streaming sales aggregates fed by the bronze table.

The bronze table is already free of copies, so these jobs only aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numeric import SUM_TYPE
from orderlens.functions.text import strip_whitespace
from orderlens.functions.timeparse import parse_timestamp
from orderlens.session import source_tag, stream_state_dir
from orderlens.sources.tables import table_location
from orderlens.streaming.bronze import BRONZE_SCHEMA, ingest_stream

DAILY_TOTALS = "order_day date, market string, lines long, sales double"
FINAL_MONTHS = "month date, market string, lines long, sales double"


def _bronze_stream(spark: SparkSession, bronze: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(bronze)


def market_label(c: F.Column) -> F.Column:
    """Market as in the clean lines: null becomes 'Unknown', then white space is trimmed."""
    return strip_whitespace(F.coalesce(c, F.lit("Unknown")))


def daily_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> str:
    """Running line count and sales per (order day, market), counting every line however late.

    State (one entry per day and market) lives in the checkpoint.  Each batch
    writes the new totals of the days and markets it changed, in a folder of its
    own that a replay replaces; ``read_daily_sales`` picks the newest totals.
    """
    bronze = ingest_stream(spark, source, max_files_per_trigger)
    location = table_location(spark, f"daily_sales_totals_{source_tag(source)}")
    lines = _bronze_stream(spark, bronze, max_files_per_trigger)
    ts = parse_timestamp(F.col("order_date"))
    agg = (
        lines.withColumn("_ts", ts)
        .where(F.col("_ts").isNotNull())
        .groupBy(F.to_date("_ts").alias("order_day"), market_label(F.col("market")).alias("market"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sales").cast(SUM_TYPE)).alias("_sales"))
        .select("order_day", "market", "lines", F.col("_sales").cast("double").alias("sales"))
    )
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch: df.write.mode("overwrite").parquet(f"{location}/batch={batch}"))
        .option("checkpointLocation", stream_state_dir(spark, "daily_sales_totals", source))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return location


def read_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """The newest totals per (order day, market).

    Lines are only ever added, so the newest totals are those with most lines,
    also after a lost checkpoint has made the stream count from the start again.
    """
    totals = spark.read.schema(DAILY_TOTALS).parquet(location)
    newest = totals.groupBy("order_day", "market").agg(F.max(F.struct("lines", "sales")).alias("newest"))
    return newest.select("order_day", "market", "newest.lines", "newest.sales")


def monthly_sales_watermarked(
    spark: SparkSession, source: str, lateness: str = "62 days", max_files_per_trigger: int | None = None
) -> str:
    """Monthly lines and sales per market, emitted once the order-time watermark passes the month.

    The watermark trails the latest order month seen by ``lateness``.  A line
    whose month is already behind the watermark when it lands is discarded,
    so months are final when published.  A line ordered later than it landed has
    a mistyped time: it is left out, as it would close months that are still
    filling.  A month has its own partition, so publishing it again, after a
    replayed batch or a lost checkpoint, replaces it.
    """
    bronze = ingest_stream(spark, source, max_files_per_trigger)
    location = table_location(spark, f"monthly_sales_final_{source_tag(source)}")
    lines = _bronze_stream(spark, bronze, max_files_per_trigger)
    ts = parse_timestamp(F.col("order_date"))
    month = F.date_trunc("month", ts).cast("timestamp")
    agg = (
        lines.withColumn("month_start", month)
        .where(F.col("month_start").isNotNull() & (ts <= F.col("ingested_at")))
        .withWatermark("month_start", lateness)
        .groupBy("month_start", market_label(F.col("market")).alias("market"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("sales").cast(SUM_TYPE)).alias("_sales"))
        .select(
            F.to_date("month_start").alias("month"), "market", "lines", F.col("_sales").cast("double").alias("sales")
        )
    )

    def publish(df: DataFrame, _id: int) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(location)

    query = (
        agg.writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", stream_state_dir(spark, "monthly_sales_final", source))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return location
