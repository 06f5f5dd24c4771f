"""Global ranks, running sums and dense ids: the distributed path equals a one-task window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.functions import ranking


def test_running_sum_over_partitions_matches_window(spark):
    rng = random.Random(11)
    rows = [(f"p{i:04d}", float(rng.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "product string, revenue double").repartition(6)
    order = [F.col("revenue").desc(), F.col("product")]
    got = ranking.rank_with_running_sum(df, order, "revenue", "rank", "cum").select("product", "rank", "cum")
    w = Window.orderBy(*order)
    want = df.select(
        "product",
        F.row_number().over(w).alias("rank"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
