"""Active customers over any range of days, from one stored summary per market and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's registers: distinct counts are off by less than 1% in most cases.
SKETCH_SIZE = 14


def daily_customer_sketches(lines: DataFrame) -> DataFrame:
    """One mergeable sketch of the customers per market and order day; lines without an order time are left out."""
    dated = lines.where("order_date is not null").groupBy("market", F.to_date("order_date").alias("order_day"))
    return dated.agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def active_customers(sketches: DataFrame, windows: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Distinct customers of the days that end with each day, per market, from daily sketches alone.

    Sketches of 2, 4, 8, ... days are made from two of half the length.  Any
    range is the union of two such blocks, which may overlap, as a customer counts once.
    """
    markets = sketches.groupBy("market").agg(F.min("order_day").alias("first"), F.max("order_day").alias("last"))
    days = markets.select("market", F.explode(F.sequence("first", "last")).alias("order_day"))
    blocks = days.join(sketches, ["market", "order_day"], "left").withColumn("sold", F.col("customers").isNotNull())
    by_day = Window.partitionBy("market").orderBy("order_day")

    def with_earlier(block: str, days_before: int):
        earlier = F.lag(block, days_before).over(by_day)
        return F.coalesce(F.hll_union(block, earlier), F.col(block), earlier)

    length, block = 1, "customers"
    counts = {}
    for window in sorted(windows):
        while length * 2 <= window:
            blocks = blocks.withColumn(f"days_{length * 2}", with_earlier(block, length))
            length *= 2
            block = f"days_{length}"
        name = f"customers_{window}d"
        blocks = blocks.withColumn(name, F.hll_sketch_estimate(with_earlier(block, window - length) if window > length else F.col(block)))
        counts[window] = name
    return blocks.where("sold").select("market", "order_day", *(counts[w] for w in windows))
