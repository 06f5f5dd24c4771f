"""How monthly sales totals grow and are corrected while order lines keep landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import SUM_TYPE


def sales_revision_history(lines: DataFrame) -> DataFrame:
    """Lines and sales of each order month as known at the end of each landing month.

    ``lines`` has line_id, ingested_at, sales and a parsed order_date.  A line
    counts with its latest version so far: a newer version takes the older one
    out of its month, also when its own order time is unreadable.  One row per
    (period, as_of) in which a line landed.
    """
    months = lines.select(
        "line_id",
        "ingested_at",
        F.date_format("order_date", "yyyy-MM").alias("period"),
        F.date_format("ingested_at", "yyyy-MM").alias("as_of"),
        F.coalesce(F.col("sales").cast(SUM_TYPE), F.lit(0)).cast(SUM_TYPE).alias("sales"),
    )
    landed = months.groupBy("period", "as_of").agg(F.lit(True).alias("landed"))
    # At most one version of a line per landing month, so its window is short.
    standing = months.groupBy("line_id", "as_of").agg(F.max_by(F.struct("period", "sales"), "ingested_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy("line_id").orderBy("as_of"))
    versions = standing.withColumn("before", before)
    added = versions.select("as_of", "now.period", F.lit(1).alias("lines"), "now.sales")
    replaced = versions.where("before is not null").select("as_of", "before.period", F.lit(-1).alias("lines"), -F.col("before.sales"))
    changes = added.union(replaced)
    totals = changes.groupBy("period", "as_of").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    so_far = Window.partitionBy("period").orderBy("as_of")
    return (
        totals.where("period is not null")
        .join(landed, ["period", "as_of"], "full")
        .where("period is not null")
        .select(
            "period",
            "as_of",
            "landed",
            F.coalesce(F.sum("lines").over(so_far), F.lit(0)).alias("lines"),
            F.coalesce(F.sum("sales").over(so_far).cast("double"), F.lit(0.0)).alias("sales"),
        )
        .where("landed")
        .drop("landed")
        .orderBy("period", "as_of")
    )
