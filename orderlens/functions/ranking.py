"""Global ranks and running sums that do not funnel every row into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import reliable_checkpoint


def rank_with_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    rank_col: str = "rank",
    sum_col: str = "running_sum",
) -> DataFrame:
    """Add a 1-based ``rank_col`` in ``order`` and the running sum of ``value`` up to each row.

    ``order`` must be a total order (include tie-breakers).  Rows are
    range-partitioned, pinned with a checkpoint, ranked within each partition and
    shifted by the row counts and sums of all earlier partitions.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = reliable_checkpoint(ranged.withColumn("_pid", F.spark_partition_id()))
    within = Window.partitionBy("_pid").orderBy(*order)
    local = ranged.withColumn("_lr", F.row_number().over(within)).withColumn(
        "_ls", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count.
    offsets = (
        ranged.groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
        .select("_pid", F.sum("_n").over(before).alias("_rn0"), F.sum("_s").over(before).alias("_rs0"))
        .fillna(0, ["_rn0"])
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_lr") + F.col("_rn0")).cast("int"))
        .withColumn(sum_col, F.coalesce(F.col("_rs0"), F.lit(0)) + F.col("_ls"))
        .drop("_pid", "_lr", "_ls", "_rn0", "_rs0")
    )
