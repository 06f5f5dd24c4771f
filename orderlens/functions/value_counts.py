"""Medians and sums of a growing table, from stored counts of its values.

Each batch stores how often every value occurs in it.  Counts of several batches
merge by addition, so the statistics after a new batch need no earlier row again.

Values fall into cells that keep their order.  The cells' totals tell which cell
holds a median, and only the values of that cell are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import SUM_TYPE

#: Cells per doubling of a value, and a number above the cell of any double.
CELLS, CELL_LIMIT = 64, 100_000

VALUE_COUNTS = "column string, v double, cell int, copies long, batch string"


def _cell(v: Column) -> Column:
    """A whole number that never falls as ``v`` grows; null for null."""
    size = F.floor(F.least(F.log2(F.abs(v)), F.lit(1100.0)) * CELLS) + CELL_LIMIT
    return F.when(v == 0, 0).otherwise(F.signum(v) * size).cast("int")


def value_counts(df: DataFrame, columns: Sequence[str], batch: str = "batch") -> DataFrame:
    """How often each value of ``columns`` occurs per batch; missing values are counted at null."""
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("v")) for c in columns))
    counted = df.select(F.col(batch).alias("batch"), F.inline(pairs)).groupBy("batch", "column", "v").agg(F.count("*").alias("copies"))
    return counted.select("column", "v", _cell(F.col("v")).alias("cell"), "copies", "batch")


def statistics_as_of(counts: DataFrame, batches: Sequence[str]) -> DataFrame:
    """Per column and each of ``batches``: statistics of all values up to that batch.

    Returns batch, column, ``n`` values, ``nulls``, the exact interpolated
    ``median``, and ``sum`` and ``sumsq`` as decimals of values taken to 6 places.
    """
    d, copies = F.col("v").cast(SUM_TYPE), F.col("copies")
    known = F.when(F.col("v").isNotNull(), copies).otherwise(0)
    sums = {"n": known, "nulls": copies - known, "sum": d * copies, "sumsq": d * d * copies}
    later = F.filter(F.array(*map(F.lit, batches)).cast("array<string>"), lambda b: b >= F.col("batch"))

    def merged(keys: Sequence[str], parts: dict[str, Column]) -> DataFrame:
        """Sums per batch, then added to every later batch that is asked for."""
        per_batch = counts.groupBy("batch", *keys).agg(*(F.sum(c).alias(name) for name, c in parts.items()))
        spread = per_batch.select(F.explode(later).alias("as_of"), *keys, *parts)
        return spread.groupBy("as_of", *keys).agg(*(F.sum(name).alias(name) for name in parts))

    totals = merged(["column"], sums)
    group = Window.partitionBy("as_of", "column")
    n, until = F.sum("copies").over(group), F.sum("copies").over(group.orderBy("cell"))
    holds = lambda rank: (F.col("until") >= F.col(rank)) & (F.col("until") - copies < F.col(rank))
    middle = (
        merged(["column", "cell"], {"copies": copies})
        .where("cell is not null")
        .select("*", F.floor((n + 1) / 2).alias("first"), (F.floor(n / 2) + 1).alias("last"), until.alias("until"))
        .where(holds("first") | holds("last"))
        .select("as_of", "column", "cell", "first", "last", (F.col("until") - copies).alias("before"))
    )
    # At most two cells per batch and column.
    inside = (
        counts.join(F.broadcast(middle), ["column", "cell"])
        .where("batch <= as_of")
        .groupBy("as_of", "column", "cell", "first", "last", "before", "v")
        .agg(F.sum("copies").alias("copies"))
    )
    reached = F.col("before") + F.sum("copies").over(Window.partitionBy("as_of", "column", "cell").orderBy("v"))
    at = [F.max(F.when(holds(rank), F.col("v"))) for rank in ("first", "last")]
    medians = inside.withColumn("until", reached).groupBy("as_of", "column").agg(((at[0] + at[1]) / 2).alias("median"))
    return totals.join(medians, ["as_of", "column"], "left").select(
        F.col("as_of").alias("batch"), "column", "n", "nulls", "median", "sum", "sumsq"
    )
