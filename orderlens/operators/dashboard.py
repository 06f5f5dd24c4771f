"""Chart-ready tables for the dashboard, computed from the fact rather than typed in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import exact_sum, round_half_away
from orderlens.functions.scalars import scalar_columns
from orderlens.operators.features import risk_tier

CARDS = [
    ("Total Revenue", "total_revenue", "money"),
    ("Avg Monthly Revenue", "avg_monthly_revenue", "money"),
    ("Units Sold", "total_units_sold", "count"),
    ("Late Delivery Rate", "late_delivery_rate_pct", "rate"),
    ("Avg Profit Margin", "avg_profit_margin_pct", "rate"),
]


def _display(value: Column, kind: str) -> Column:
    if kind == "money":
        millions = F.concat(F.lit("$"), F.format_string("%.2f", round_half_away(value / F.lit(1e6), 2)), F.lit("M"))
        thousands = F.concat(F.lit("$"), F.format_string("%.1f", round_half_away(value / F.lit(1e3), 1)), F.lit("K"))
        return F.when(value >= F.lit(1e6), millions).otherwise(thousands)
    if kind == "count":
        return F.format_number(value, 0)
    return F.concat(F.format_string("%.1f", round_half_away(value, 1)), F.lit("%"))


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """Five (label, value, display) cards from the one-row KPI summary."""
    cards = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(label).alias("label"),
                F.col(col).cast("double").alias("value"),
                F.when(F.col(col).isNotNull(), _display(F.col(col).cast("double"), kind)).alias("display"),
            )
            for i, (label, col, kind) in enumerate(CARDS)
        ]
    )
    return kpis.select(F.explode(cards).alias("c")).select("c.label", "c.value", "c.display").orderBy(F.col("c.pos"))


def forecast_chart_series(actual_and_forecast: DataFrame) -> DataFrame:
    """One value per period; the last actual point also starts the forecast line."""
    w = Window.orderBy("period")
    has_actual = F.col("actual_sales").isNotNull()
    next_actual = F.lead("actual_sales").over(w)
    return actual_and_forecast.select(
        "period",
        F.coalesce("actual_sales", "forecast_sales").alias("value"),
        has_actual.alias("on_actual_line"),
        (F.col("forecast_sales").isNotNull() | (has_actual & next_actual.isNull())).alias("on_forecast_line"),
    ).orderBy("period")


def category_risk_ranking(by_category: DataFrame) -> DataFrame:
    """Categories ranked by mean risk score (descending, nulls last, ties by name)."""
    w = Window.orderBy(F.col("avg_stockout_risk").desc_nulls_last(), F.col("category"))
    return by_category.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "category",
        F.col("avg_stockout_risk").alias("risk"),
        F.col("total_orders").alias("orders"),
        "high_risk_pct",
    ).orderBy("rank")


def late_rate_vs_target(fact: DataFrame, target_pct: float = 10.0) -> DataFrame:
    """Markets ranked by late rate with revenue, gap to target, and whether the target is met (strictly below)."""
    g = fact.groupBy("market").agg(
        (F.avg("is_late_delivery") * F.lit(100.0)).alias("_rate"), exact_sum("sales").alias("_rev")
    )
    g = g.withColumn("late_pct", round_half_away("_rate", 1))
    w = Window.orderBy(F.col("late_pct").desc_nulls_last(), F.col("market"))
    return g.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("market").alias("region"),
        "late_pct",
        round_half_away("_rev", 2).alias("revenue"),
        round_half_away(F.col("_rate") - F.lit(target_pct), 1).alias("gap_to_target_pct"),
        (F.col("_rate") < F.lit(target_pct)).alias("meets_target"),
    ).orderBy("rank")


def seasonality_profile(index: DataFrame, peak: float = 115.0, low: float = 85.0) -> DataFrame:
    """Month name, displayed index, buffer above the 100 baseline, and a tier from the displayed index."""
    shown = F.col("seasonality_index")
    return index.select(
        "month",
        F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMM").alias("month_name"),
        shown.alias("index"),
        round_half_away(shown - F.lit(100.0), 1).alias("buffer_pct"),
        F.when(shown > F.lit(peak), F.lit("Peak Demand"))
        .when(shown < F.lit(low), F.lit("Low Demand"))
        .otherwise(F.lit("Normal"))
        .alias("demand_tier"),
    ).orderBy("month")


def revenue_delay_quadrants(fact: DataFrame) -> DataFrame:
    """Per category revenue against mean delay, split at the unweighted means across categories.

    The risk label applies the line-level tier edges to the category's mean
    score; it is a score, not a probability.
    """
    g = fact.groupBy("product_type").agg(
        exact_sum("sales").alias("_rev"),
        F.avg("delivery_delay_days").alias("_delay"),
        F.avg("stockout_risk_score").alias("_risk"),
    )
    means = scalar_columns(g.agg(F.avg("_rev").alias("rev"), F.avg("_delay").alias("delay")))
    high_rev = F.coalesce(F.col("_rev") > means["rev"], F.lit(False))
    high_delay = F.coalesce(F.col("_delay") > means["delay"], F.lit(False))
    return g.select(
        F.col("product_type").alias("category"),
        round_half_away("_rev", 2).alias("revenue"),
        round_half_away("_delay", 1).alias("delay"),
        risk_tier(F.col("_risk")).alias("risk"),
        high_rev.alias("high_revenue"),
        high_delay.alias("high_delay"),
        (high_rev & high_delay).alias("is_priority"),
    ).orderBy("category")
