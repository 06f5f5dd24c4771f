"""Exact medians and column statistics that never gather a group's values in one task.

Spark's built-in ``median`` keeps, per group, a map of every distinct value and
merges it in a single task.  With a hot group (one market holding a third of
all lines) or a continuous measure (margins), that map grows with the data.

Here one pass counts each column's values and sketches its quantiles, combined
on every executor before anything is shuffled.  The sketch gives a range that
surely holds the median and about three thousandths of the values.  While a range
still holds more than ``final_rows`` values, another pass sketches those strictly
inside it.  The last pass counts the values below the range and the distinct ones
within, again map-side, and the few that are left are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import reliable_checkpoint

#: Cells into which a quantile sketch cuts a range, and the sketch's accuracy (ranks are off by 1/accuracy at most).
CELLS, ACCURACY = 1024, 10_000
#: Up to so many ranges go to every executor; beyond, the values are dealt by group and one of SALTS slices.
BROADCAST_RANGES, SALTS = 10_000, 32


def _number(column: str) -> Column:
    """The column as a double; NaN counts as missing."""
    v = F.col(column).cast("double")
    return F.when(~F.isnan(v), v)


def _cuts(v: Column) -> Column:
    """CELLS + 1 values that cut ``v`` into cells of nearly equal count."""
    # One constant, as plans with a thousand literals are slow to analyse.
    shares = F.split(F.lit(",".join(str(i / CELLS) for i in range(CELLS + 1))), ",").cast("array<double>")
    return F.percentile_approx(v, shares, ACCURACY)


def _range_around(first: Column, last: Column, count: Column, lo: Column, hi: Column) -> list[Column]:
    """The values around ranks ``first`` to ``last`` of ``count`` sketched ones, a cell wider at either end, within ``lo`` to ``hi``."""
    start, end = F.floor(F.try_divide(first - 1, count) * CELLS), F.floor(F.try_divide(last, count) * CELLS) + 3
    return [
        F.when((first > 0) & (start > 0), F.get("cuts", start.cast("int") - 1)).otherwise(lo).alias("lo"),
        F.when((last <= count) & (end <= CELLS + 1), F.get("cuts", end.cast("int") - 1)).otherwise(hi).alias("hi"),
    ]


def _settled(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``df`` now: without groups its few rows, one per column, are kept by the driver."""
    return reliable_checkpoint(df) if by else df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def _in_ranges(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each value with its group's range; no group's values meet in one task."""
    if ranges.count() <= BROADCAST_RANGES:
        return values.join(F.broadcast(ranges), "group")
    salted = values.withColumn("salt", F.spark_partition_id() % SALTS)
    return salted.join(ranges.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["group", "salt"]).drop("salt")


def _narrowed(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Shrink each range to a few cells of the values strictly inside it."""
    v = F.col("v")
    inside = F.when((v > F.col("lo")) & (v < F.col("hi")), v)
    counted = _in_ranges(values, ranges).groupBy("group", "first", "last", "lo", "hi").agg(
        F.count_if(v <= F.col("lo")).alias("before"), F.count(inside).alias("inside"), _cuts(inside).alias("cuts")
    )
    ranks = [F.col(r) - F.col("before") for r in ("first", "last")]
    return counted.select(
        "group", "first", "last", *_range_around(*ranks, F.col("inside"), F.col("lo"), F.col("hi")), (F.col("inside") * 5 / CELLS).alias("held")
    )


def column_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), *, moments: Sequence[str] = (), final_rows: int = 100_000
) -> DataFrame:
    """Per group and column: ``n`` values, ``nulls`` and the exact interpolated ``median``.

    NaN counts as null, and a null group is a group of its own.  The median is
    null without a value.  For the columns in ``moments`` the exact ``sum`` and
    sum of squares (``sumsq``) follow as decimals of values taken to 6 places, so
    what is derived from them does not depend on partitioning; for others they are null.
    """
    source = df.select(*by, *[_number(c).alias(f"value_{i}") for i, c in enumerate(columns)]).persist(StorageLevel.MEMORY_AND_DISK)
    # A struct compares its null fields as equal, so groups join without special cases.
    pairs = F.array(
        *(F.struct(F.struct(*by, F.lit(c).alias("column")).alias("group"), F.col(f"value_{i}").alias("v")) for i, c in enumerate(columns))
    )
    values = source.select(F.inline(pairs))
    try:
        d = F.when(F.col("group.column").isin(*moments), F.col("v")).cast("decimal(28,6)")
        n, nothing = F.col("n"), F.lit(None).cast("double")
        first, last = F.floor((n + 1) / 2), F.floor(n / 2) + 1
        # The ranks of an odd count are one and the same.
        statistics = _settled(
            values.groupBy("group")
            .agg(F.count("v").alias("n"), F.count_if(F.col("v").isNull()).alias("nulls"), F.sum(d).alias("sum"), F.sum(d * d).alias("sumsq"), _cuts(F.col("v")).alias("cuts"))
            .select("group", "n", "nulls", "sum", "sumsq", first.alias("first"), last.alias("last"), *_range_around(first, last, n, nothing, nothing)),
            by,
        )
        infinity = F.lit(float("inf"))
        ranges = statistics.where("n > 0").select(
            "group", "first", "last", F.coalesce("lo", -infinity).alias("lo"), F.coalesce("hi", infinity).alias("hi"), (n * 5 / CELLS).alias("held")
        )
        while not ranges.where(F.col("held") > final_rows).isEmpty():
            wide = F.col("held") > final_rows
            ranges = _settled(ranges.where(~wide).union(_narrowed(values, ranges.where(wide))), by)
        # Values below a range count as one, at null; nulls sort first.
        held = (
            _in_ranges(values.where("v is not null"), ranges)
            .where("v <= hi")
            .groupBy("group", "first", "last", F.when(F.col("v") >= F.col("lo"), F.col("v")).alias("v"))
            .agg(F.count("*").alias("copies"))
        )
        until = F.sum("copies").over(Window.partitionBy("group").orderBy("v"))
        at = [F.max(F.when((F.col("until") >= F.col(r)) & (F.col("until") - F.col("copies") < F.col(r)), F.col("v"))) for r in ("first", "last")]
        medians = held.withColumn("until", until).groupBy("group").agg(((at[0] + at[1]) / 2).alias("median"))
        return _settled(statistics.join(medians, "group", "left").select("group.*", "n", "nulls", "median", "sum", "sumsq"), by)
    finally:
        source.unpersist()


def exact_medians(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), *, final_rows: int = 100_000) -> DataFrame:
    """Interpolated median of each column's non-null, non-NaN values per group.

    Returns one row per (group, column) with at least one value:
    ``*by, column, median``.  Null is a group of its own.
    """
    found = column_statistics(df, columns, by, final_rows=final_rows)
    return found.where("n > 0").select(*by, "column", "median")
