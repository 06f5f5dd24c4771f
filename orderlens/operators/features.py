"""Per-line features: calendar parts, delivery delay, unit economics and stock-out risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import round_half_even
from orderlens.functions.scalars import scalar_columns

DAY_MICROS = 86_400_000_000


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Calendar year (not ISO week-year), month, quarter, ISO week and weekday (Monday 0)."""
    return {
        "order_year": F.year(ts),
        "order_month": F.month(ts),
        "order_quarter": F.quarter(ts),
        "order_week": F.weekofyear(ts),
        "order_dayofweek": F.weekday(ts),
    }


def add_calendar_features(df: DataFrame, ts: str = "order_date") -> DataFrame:
    """Add order_year, order_month, order_quarter, order_week and order_dayofweek."""
    return df.withColumns(calendar_columns(F.col(ts)))


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour days from start to end, rounded down (minus one hour is -1)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(float(DAY_MICROS))).cast("int")


def add_delivery_delay(
    df: DataFrame, order_ts: str = "order_date", ship_ts: str = "ship_date", threshold_days: int = 3
) -> DataFrame:
    """delivery_delay_days, and is_late_delivery = 1 when the delay exceeds the threshold.

    An unknown delay counts as on time.
    """
    delay = elapsed_days(F.col(order_ts), F.col(ship_ts))
    return df.withColumn("delivery_delay_days", delay).withColumn(
        "is_late_delivery", F.when(F.col("delivery_delay_days") > threshold_days, 1).otherwise(0)
    )


def add_unit_economics(df: DataFrame) -> DataFrame:
    """revenue_per_unit (null when quantity is 0) and profit_margin_pct (null when sales is 0), as far as their columns exist."""
    ratios = {}
    if {"sales", "quantity"} <= set(df.columns):
        ratios["revenue_per_unit"] = F.try_divide(F.col("sales"), F.col("quantity"))
    if {"profit", "sales"} <= set(df.columns):
        ratios["profit_margin_pct"] = F.try_divide(F.col("profit"), F.col("sales")) * F.lit(100.0)
    return df.withColumns(ratios) if ratios else df


def risk_tier(score: Column, low: float = -0.5, high: float = 0.5) -> Column:
    """Right-closed bins: Low up to ``low``, Medium up to ``high``, High above; null stays null."""
    return (
        F.when(score <= F.lit(low), F.lit("Low"))
        .when(score <= F.lit(high), F.lit("Medium"))
        .when(score > F.lit(high), F.lit("High"))
    )


def add_stockout_risk(
    df: DataFrame, low: float = -0.5, high: float = 0.5, stats: tuple | None = None
) -> DataFrame:
    """stockout_risk_score = z(quantity) - z(sales), half-even to 3 places, and its tier.

    Mean and sample deviation are over all rows of ``df``: either given as
    ``stats`` = (mean quantity, deviation of quantity, mean sales, deviation of
    sales), or computed here in one global aggregate broadcast back as a single
    row.  A column with zero or undefined deviation makes every score null.
    """
    if stats is not None:
        mq, sq, ms, ss = (F.lit(v).cast("double") for v in stats)
    else:
        s = scalar_columns(
            df.agg(
                F.avg("quantity").alias("mq"),
                F.stddev_samp("quantity").alias("sq"),
                F.avg("sales").alias("ms"),
                F.stddev_samp("sales").alias("ss"),
            )
        )
        mq, sq, ms, ss = s["mq"], s["sq"], s["ms"], s["ss"]
    z_q = F.try_divide(F.col("quantity") - mq, sq)
    z_s = F.try_divide(F.col("sales") - ms, ss)
    score = round_half_even(z_q - z_s, 3)
    return df.withColumn("stockout_risk_score", score).withColumn(
        "stockout_risk_tier", risk_tier(F.col("stockout_risk_score"), low, high)
    )


def enrich(clean: DataFrame, risk_stats: tuple | None = None) -> DataFrame:
    """Calendar, delivery, unit-economics and risk features, appended in that order.

    A feature is left out when the lines lack a column that it needs.
    """
    have, out = set(clean.columns), clean
    if "order_date" in have:
        out = add_calendar_features(out)
    if {"order_date", "ship_date"} <= have:
        out = add_delivery_delay(out)
    out = add_unit_economics(out)
    return add_stockout_risk(out, stats=risk_stats) if {"quantity", "sales"} <= have else out
