"""Land raw order-line files into a de-duplicated bronze table, once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.cleaning import drop_copies_by_line
from orderlens.session import prepare, source_tag, stream_state_dir
from orderlens.sources.order_lines import (
    LINE_VERSION_KEY,
    ORDER_LINE_COLUMNS,
    ORDER_LINE_SCHEMA,
    apply_missing_rule,
)
from orderlens.sources.tables import table_location

PARTITION = "ingest_month"
#: Declared, so that a table whose first write left no file can still be read.
BRONZE_SCHEMA = T.StructType([*ORDER_LINE_SCHEMA.fields, T.StructField(PARTITION, T.StringType())])


def bronze_location(spark: SparkSession, source: str) -> str:
    """Location of the bronze table for one source."""
    return table_location(spark, f"bronze_order_lines_{source_tag(source)}")


def read_landed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed order-line files as a stream, with the declared schema and the missing-value rule."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return apply_missing_rule(reader.parquet(stream_path(spark, source)).select(*ORDER_LINE_COLUMNS))


def stream_path(spark: SparkSession, source: str) -> str:
    """A path the file stream source accepts: a landing folder as is, a single file as a glob matching only it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{source[:-1]}[{source[-1]}]"
    return source


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_new_lines(spark: SparkSession, batch: DataFrame, location: str) -> None:
    """Append the batch's line versions that the bronze table does not hold yet.

    Copies inside the batch are dropped; versions already landed are removed by
    an anti-join against only the ingest-date partitions the batch touches.
    """
    incoming = drop_copies_by_line(batch).withColumn(PARTITION, F.date_format("ingested_at", "yyyy-MM"))
    if _path_exists(spark, location):
        span = incoming.agg(
            F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi"), F.collect_set(PARTITION).alias("months")
        ).first()  # one row: the batch's landing-time range and its months
        if span["lo"] is None:
            return
        # Copies share ingested_at, so only landed rows inside the batch's time range can match;
        # the month filter prunes partitions and the range filter uses Parquet min/max statistics.
        landed = (
            spark.read.schema(BRONZE_SCHEMA).parquet(location)
            .where(F.col(PARTITION).isin(span["months"]))
            .where(F.col("ingested_at").between(span["lo"], span["hi"]))
            .select(*LINE_VERSION_KEY, PARTITION)
        )
        incoming = incoming.join(landed, [*LINE_VERSION_KEY, PARTITION], "left_anti")
    incoming.write.mode("append").partitionBy(PARTITION).parquet(location)


def ingest_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> str:
    """Run the bronze ingest over all files available now; return the bronze location."""
    prepare(spark)
    location = bronze_location(spark, source)
    stream = read_landed_stream(spark, source, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: append_new_lines(spark, df, location))
        .option("checkpointLocation", stream_state_dir(spark, "bronze_order_lines", source))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return location


def read_bronze(spark: SparkSession, location: str) -> DataFrame:
    """The bronze table in landed column order."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(location).select(*ORDER_LINE_COLUMNS)
