"""The current-lines table: the latest version of every order line.

Merging is an upsert by ``line_id`` where a greater ``ingested_at`` wins.  It
is order-independent and idempotent: applying batches in any order, or one
batch twice, gives the same table.  The table is partitioned by a hash bucket
of ``line_id``; a merge reads and rewrites only the buckets its batch touches
(dynamic partition overwrite), so a small batch does not rewrite the table.

Replacing a bucket deletes its old files before the new ones are in place.  The
merged rows are therefore written to a staging folder first, and the next merge
publishes them again if the last one stopped halfway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64


def latest_versions(lines: DataFrame, key: str = "line_id", version: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (partial aggregation per key)."""
    cols = lines.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version))
    return lines.groupBy(key).agg(best.alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def _bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reaches."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def staging_location(location: str) -> str:
    """Where a merge keeps its rows until the table at ``location`` holds them."""
    return f"{location.rstrip('/')}_staged"


def _publish(spark: SparkSession, location: str, schema: T.StructType) -> None:
    """Replace the buckets found in the staging folder, then empty that folder."""
    staged = spark.read.schema(schema).parquet(staging_location(location))
    (
        # Several tasks may write a large bucket; small ones share a task.
        staged.hint("rebalance", "_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_bucket")
        .parquet(location)
    )
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(staging_location(location))


def merge_latest(
    spark: SparkSession, location: str, batch: DataFrame, key: str = "line_id", version: str = "ingested_at",
    buckets: int = BUCKETS,
) -> None:
    """Upsert ``batch`` into the current-lines table at ``location``, keeping the latest version of each key."""
    cols = batch.columns
    incoming = latest_versions(batch, key, version).withColumn("_bucket", _bucket(key, buckets))
    staged = staging_location(location)
    # Rows are left there, fully written, only by a merge that stopped while publishing.
    if path_exists(spark, f"{staged}/_SUCCESS") and not spark.read.schema(incoming.schema).parquet(staged).isEmpty():
        _publish(spark, location, incoming.schema)
    touched = [r["_bucket"] for r in incoming.select("_bucket").distinct().collect()]  # at most `buckets` values
    merged = incoming
    if path_exists(spark, location):
        current = spark.read.schema(incoming.schema).parquet(location).where(F.col("_bucket").isin(touched))
        merged = latest_versions(current.select(*cols, "_bucket").unionByName(incoming), key, version)
    merged.write.mode("overwrite").parquet(staged)
    _publish(spark, location, incoming.schema)


def read_current(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """The current-lines table at ``location`` with the columns of ``schema``, also when it has no rows yet."""
    return spark.read.schema(schema).parquet(location).select(*schema.names)
