"""Headline KPIs, risk-tier counts and the regional breakdown.

KPI figures round half to even.  Sums that see no value are 0 here (an
all-empty market still reports revenue 0), unlike the planning reports, where
they stay null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import SUM_TYPE, exact_sum, round_half_even
from orderlens.functions.quantiles import exact_medians
from orderlens.functions.scalars import scalar_columns

KPI_COLUMNS = [
    "total_revenue",
    "avg_monthly_revenue",
    "total_profit",
    "total_units_sold",
    "avg_delivery_delay_days",
    "late_delivery_rate_pct",
    "avg_profit_margin_pct",
]


def _kpis(fact: DataFrame, by: Sequence[str], margin_medians: DataFrame) -> DataFrame:
    by = list(by)
    # One pass over the lines at (group, month) grain; every figure but the median rolls up from it.
    months = fact.groupBy(*by, "order_year", "order_month").agg(
        F.sum(F.col("sales").cast(SUM_TYPE)).alias("_s"),
        F.sum(F.col("profit").cast(SUM_TYPE)).alias("_p"),
        F.sum(F.col("quantity").cast(SUM_TYPE)).alias("_q"),
        F.sum("delivery_delay_days").alias("_dsum"),
        F.count("delivery_delay_days").alias("_dn"),
        F.sum("is_late_delivery").alias("_late"),
        F.count(F.lit(1)).alias("_n"),
    )
    dated = F.col("order_year").isNotNull() & F.col("order_month").isNotNull()
    main = months.groupBy(*by).agg(
        F.coalesce(F.sum("_s").cast("double"), F.lit(0.0)).alias("_rev"),
        F.coalesce(F.sum("_p").cast("double"), F.lit(0.0)).alias("_profit"),
        F.coalesce(F.sum("_q"), F.lit(0)).alias("_units"),
        (F.sum("_dsum") / F.sum("_dn")).alias("_delay"),
        (F.sum("_late") / F.sum("_n")).alias("_late"),
        (
            F.sum(F.when(dated, F.coalesce(F.col("_s"), F.lit(0)))).cast("double")
            / F.count(F.when(dated, F.lit(1)))
        ).alias("_monthly"),
    )
    if by:
        joined = main.join(margin_medians, [main[b].eqNullSafe(margin_medians[b]) for b in by], "left").select(
            *[main[c] for c in main.columns], margin_medians["median"].alias("_margin")
        )
    else:
        margin = scalar_columns(margin_medians.select(F.col("median").alias("_margin")))["_margin"]
        joined = main.select("*", margin.alias("_margin"))
    return joined.select(
        *by,
        round_half_even("_rev", 2).alias("total_revenue"),
        round_half_even("_monthly", 2).alias("avg_monthly_revenue"),
        round_half_even("_profit", 2).alias("total_profit"),
        F.col("_units").cast("long").alias("total_units_sold"),
        round_half_even("_delay", 1).alias("avg_delivery_delay_days"),
        round_half_even(F.col("_late") * F.lit(100.0), 1).alias("late_delivery_rate_pct"),
        round_half_even("_margin", 1).alias("avg_profit_margin_pct"),
    )


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row of headline figures.

    avg_profit_margin_pct is the exact interpolated median of line margins, not
    the mean.  The monthly mean averages the sales sums of the months present.
    """
    medians = exact_medians(fact, ["profit_margin_pct"])
    if medians.isEmpty():
        medians = fact.sparkSession.createDataFrame([(None,)], "median double")
    return _kpis(fact, [], medians.select("median"))


def kpi_summary_by_market(fact: DataFrame) -> DataFrame:
    """The headline figures per market, with the same definitions as ``kpi_summary``."""
    medians = exact_medians(fact, ["profit_margin_pct"], by=["market"]).select("market", "median")
    return _kpis(fact, ["market"], medians).orderBy("market")


def risk_tier_distribution(fact: DataFrame) -> DataFrame:
    """Rows per non-null stock-out risk tier."""
    return (
        fact.where(F.col("stockout_risk_tier").isNotNull())
        .groupBy("stockout_risk_tier")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("stockout_risk_tier")
    )


def regional_breakdown(fact: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` markets with the most sales: line count, mean delay and late rate.

    A null market is left out.  Ties on rounded sales go to the market name.
    """
    g = (
        fact.where(F.col("market").isNotNull())
        .groupBy("market")
        .agg(
            F.coalesce(exact_sum("sales"), F.lit(0.0)).alias("_s"),
            F.count("sales").alias("order_count"),
            F.avg("delivery_delay_days").alias("_delay"),
            F.avg("is_late_delivery").alias("late_rate"),
        )
    )
    out = g.select(
        F.col("market").alias("region"),
        round_half_even("_s", 2).alias("total_sales"),
        "order_count",
        round_half_even("_delay", 1).alias("avg_delay"),
        "late_rate",
        round_half_even(F.col("late_rate") * F.lit(100.0), 1).alias("late_rate_pct"),
    )
    return out.orderBy(F.col("total_sales").desc(), "region").limit(n)


def approx_median_margin(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median margin from a mergeable quantile sketch: rank error at most n / accuracy."""
    return fact.agg(
        F.count("profit_margin_pct").alias("margin_rows"),
        F.percentile_approx("profit_margin_pct", 0.5, accuracy).alias("median_margin_pct"),
    )


def approx_delay_quantiles_by_market(fact: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Median, 90th and 99th percentile of whole-day delays per market from a mergeable sketch.

    Rank error is at most n / accuracy (0.1% of a market's delays by default).
    """
    q = F.percentile_approx("delivery_delay_days", [0.5, 0.9, 0.99], accuracy)
    g = fact.groupBy("market").agg(F.count("delivery_delay_days").alias("delayed_lines"), q.alias("_q"))
    return g.select(
        "market",
        "delayed_lines",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    ).orderBy("market")


#: Counts under 100 are promised to be exact; estimates up to here may stand for one.
EXACT_BELOW = 120


def approx_distinct_by_market(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines (exact) and distinct orders and customers per market from HyperLogLog++ sketches.

    Sketch estimates have a relative standard deviation of ``rsd``.  An estimate
    below EXACT_BELOW is replaced by an exact count of that measure alone, whose
    distinct (market, id) pairs are few by definition.
    """
    approx = lines.groupBy("market").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("order_id", rsd).alias("_ao"),
        F.approx_count_distinct("customer_id", rsd).alias("_ac"),
    )
    small = approx.where((F.col("_ao") < EXACT_BELOW) | (F.col("_ac") < EXACT_BELOW)).select(
        F.col("market").alias("_m"), (F.col("_ao") < EXACT_BELOW).alias("_few_o"), (F.col("_ac") < EXACT_BELOW).alias("_few_c")
    )
    few = lines.join(small, lines["market"].eqNullSafe(small["_m"]))
    orders, customers = F.when(F.col("_few_o"), F.col("order_id")), F.when(F.col("_few_c"), F.col("customer_id"))
    exact = few.groupBy("market").agg(
        F.when(F.bool_or("_few_o"), F.count_distinct(orders)).alias("_eo"),
        F.when(F.bool_or("_few_c"), F.count_distinct(customers)).alias("_ec"),
    )
    joined = approx.join(exact, approx["market"].eqNullSafe(exact["market"]), "left").select(
        approx["market"], "lines", "_ao", "_ac", "_eo", "_ec"
    )
    return joined.select(
        "market",
        "lines",
        F.coalesce("_eo", "_ao").cast("long").alias("approx_orders"),
        F.coalesce("_ec", "_ac").cast("long").alias("approx_customers"),
    ).orderBy("market")
