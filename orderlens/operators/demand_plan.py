"""Seasonal sales forecasts per product that add up to categories, departments and the whole business."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import SUM_TYPE
from orderlens.session import reliable_checkpoint

AHEAD = 6
#: Months of history from which a yearly season can be told from a trend.
SEASONAL_FROM = 24


def _features(months: np.ndarray, seasonal: bool) -> np.ndarray:
    """Level, trend and, when told, one column per calendar month; months are counted from year 0."""
    columns = [np.ones(len(months)), (months - months[0]) / 12.0] if len(months) else []
    season = [(months % 12 == m).astype(float) for m in range(12)] if seasonal else []
    return np.stack([*columns, *season], axis=1)


def forecast_weights(first: int, last: int, ahead: int = AHEAD) -> dict[tuple[int, int], float]:
    """What each month from ``first`` to ``last`` adds to the least-squares forecast of each of the next months.

    A least-squares forecast is a weighted sum of the past, with the same
    weights for every series, so forecasts of products add up to the forecast of their total.
    """
    past = np.arange(first, last + 1)
    if not len(past):
        return {}
    every = _features(np.arange(first, last + 1 + ahead), len(past) >= SEASONAL_FROM)
    if len(past) == 1:
        every = every[:, :1]
    weights = every[len(past) :] @ np.linalg.pinv(every[: len(past)])
    return {(int(m), last + 1 + h): float(weights[h, i]) for h in range(ahead) for i, m in enumerate(past)}


def demand_plan(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of the next six months per product, category, department and in total, and a test on the last six.

    The test forecasts known months from those before only.  ``lines`` holds one
    version per line with an order time.  Months without lines count as 0.
    """
    spark = lines.sparkSession
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    known = lines.join(products.select("product_id"), "product_id", "left_semi")
    monthly = reliable_checkpoint(known.groupBy("product_id", month).agg(F.sum(F.col("sales").cast(SUM_TYPE)).alias("sales")))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    plans = {"forecast": (first, last), "backtest": (first, last - AHEAD)} if first is not None else {}
    weights = [(kind, *months, w) for kind, span in plans.items() for months, w in forecast_weights(*span).items()]
    weights = spark.createDataFrame(weights, "type string, month int, period int, weight double")
    # One row per month of history and month ahead: bounded by the calendar.
    forecasts = (
        monthly.join(F.broadcast(weights), "month")
        .groupBy("product_id", "type", "period")
        .agg(F.sum(F.col("sales").cast("double") * F.col("weight")).alias("forecast_sales"))
    )
    actual = monthly.select("product_id", F.lit("backtest").alias("type"), F.col("month").alias("period"), F.col("sales").alias("actual_sales"))
    keys = ["product_id", "type", "period"]
    # Each product has exactly these twelve periods.
    periods = [F.struct(F.lit(kind).alias("type"), F.lit(span[1] + h).alias("period")) for kind, span in plans.items() for h in range(1, AHEAD + 1)]
    calendar = F.array(*periods) if periods else F.array().cast("array<struct<type: string, period: int>>")
    every = products.select("product_id", "product_type", "department", F.inline(calendar))
    rows = every.join(forecasts, keys, "left").join(actual, keys, "left")
    levels = F.array(
        *[
            F.struct(F.lit(level).alias("level"), name.alias("name"))
            for level, name in (
                ("product", F.col("product_id").cast("string")), ("category", F.col("product_type")), ("department", F.col("department")), ("total", F.lit("all"))
            )
        ]
    )
    year, number = F.floor(F.col("period") / 12), F.col("period") % 12 + 1
    summed = rows.select(F.inline(levels), "period", "type", "actual_sales", "forecast_sales").groupBy("level", "name", "period", "type").agg(
        F.sum("actual_sales").cast("double").alias("actual"), F.coalesce(F.sum("forecast_sales"), F.lit(0.0)).alias("forecast_sales")
    )
    return summed.select(
        "level",
        "name",
        F.format_string("%04d-%02d", year.cast("int"), number.cast("int")).alias("period"),
        "type",
        F.when(F.col("type") == "backtest", F.coalesce("actual", F.lit(0.0))).alias("actual_sales"),
        "forecast_sales",
    )
