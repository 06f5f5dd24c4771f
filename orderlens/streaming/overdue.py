"""Alerts for order lines whose promised date passes without delivery.

Two streams meet: promises, when they become known, and delivery scans.  Each is
as old as its latest arrival, and the clock of the join is the slower one.  When
it passes the end of a promised day, every scan that could have come in time has
been read, so a promise without one is overdue.  Open promises wait in the
join's state, so a restarted stream goes on where it stopped.

A source that has nothing to send keeps the clock going with rows that have no
line id.  After a restart the clock waits until each source has sent a row again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import prepare, source_tag, state_on_disk, stream_state_dir
from orderlens.sources.tables import table_location

PROMISES = "line_id long, carrier string, promised_date date, arrived_at timestamp_ntz"
SCANS = "line_id long, delivered_at timestamp_ntz"
ALERTS = "line_id long, carrier string, promised_date date, alert_at timestamp_ntz"
#: Stands for rows that only carry the time.
CLOCK_ROW = -1
#: No row is as old as this.
BEFORE_ALL = "0001-01-01 00:00:00"


def _stream(spark: SparkSession, folder: str, schema: str, files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files) if files else reader).parquet(folder)


def overdue_stream(
    spark: SparkSession, promises: str, scans: str, lateness: str = "1 hour", remembered: str = "INTERVAL 1000 DAYS", max_files_per_trigger: int | None = None
) -> str:
    """Read both folders as far as they go and write the alerts that are due; return their location.

    Files arrive in time order, by at most ``lateness`` mixed up.  A scan that
    comes before its promise is ``remembered`` for that long before the promised day ends.
    """
    prepare(spark)
    location = table_location(spark, f"overdue_deliveries_{source_tag(promises)}")
    line = F.coalesce("line_id", F.lit(CLOCK_ROW))
    arrived = F.col("arrived_at").cast("timestamp")
    known = _stream(spark, promises, PROMISES, max_files_per_trigger)
    # Promises run ahead of the clock by the days they promise, so their arrivals join the scans as rows that only carry the time.
    due = F.greatest(F.date_add("promised_date", 1).cast("timestamp"), arrived).alias("alert_at")
    promised = known.select(line.alias("line_id"), "carrier", "promised_date", due).withWatermark("alert_at", lateness)
    arrivals = known.select(F.lit(CLOCK_ROW).cast("long").alias("scanned_line"), arrived.alias("delivered_at"))
    scanned = _stream(spark, scans, SCANS, max_files_per_trigger)
    scanned = scanned.select(line.alias("scanned_line"), F.col("delivered_at").cast("timestamp").alias("delivered_at"))
    # They leave again once their time is noted: all share one id, so a single task would keep them.  The filter reads the time
    # because Spark applies other filters before it notes the time.
    arrivals = arrivals.withWatermark("delivered_at", lateness).where(F.col("delivered_at") < BEFORE_ALL)
    delivered = scanned.withWatermark("delivered_at", lateness).union(arrivals)
    in_time = (F.col("line_id") == F.col("scanned_line")) & (F.col("delivered_at") <= F.col("alert_at")) & (
        F.col("delivered_at") >= F.col("alert_at") - F.expr(remembered)
    )
    matched = promised.join(delivered, in_time, "left_outer")

    def publish(batch: DataFrame, number: int) -> None:
        overdue = batch.where(F.col("scanned_line").isNull() & F.col("promised_date").isNotNull() & (F.col("line_id") != CLOCK_ROW))
        alerts = overdue.select("line_id", "carrier", "promised_date", F.col("alert_at").cast("timestamp_ntz").alias("alert_at"))
        alerts.write.mode("overwrite").parquet(f"{location}/batch={number}")

    writer = (
        matched.writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", stream_state_dir(spark, "overdue_deliveries", promises))
        .trigger(availableNow=True)
    )
    # Open promises and remembered scans are many; they need not fit in memory.
    with state_on_disk(spark):
        query = writer.start()
    query.awaitTermination()
    return location


def read_overdue(spark: SparkSession, location: str) -> DataFrame:
    """All alerts so far, one per line."""
    return spark.read.schema(ALERTS).parquet(location).select("line_id", "carrier", "promised_date", "alert_at")
