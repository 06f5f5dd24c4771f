"""Planning queries over fact rows.

Each function takes fact rows (see ``star.FACT_COLUMNS``) and returns a small
report.  Grouped measures use partial (map-side) aggregation, so a hot key such
as the largest market is combined on every executor before the shuffle.
Windows without a partition key run only over calendar-sized aggregates
(months, quarters).  Money is summed exactly as decimals.  Shares, changes and
classes use unrounded aggregates; sorts use the rounded output columns, with
the group keys as tie-breakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import SUM_TYPE, exact_mean, exact_sum, round_half_away
from orderlens.functions.ranking import rank_with_running_sum
from orderlens.functions.scalars import scalar_columns

CRITICAL = "CRITICAL — Intervene Now"
WARNING = "WARNING — Monitor Closely"
STABLE = "STABLE"


def dec_sum(c: str) -> Column:
    """Exact decimal sum, kept as a decimal for later exact arithmetic."""
    return F.sum(F.col(c).cast(SUM_TYPE))


def _period_variance(fact: DataFrame, year: str, sub: str, names: dict[str, str]) -> DataFrame:
    g = (
        fact.where(F.col(year).isNotNull())
        .groupBy(year, sub)
        .agg(
            exact_sum("sales").alias("_s"),
            exact_sum("quantity").alias("_u"),
            F.avg("profit_margin_pct").alias("_m"),
        )
    )
    w = Window.orderBy(year, sub)
    prev = F.lag("_s").over(w)
    return (
        g.withColumn("_d", F.col("_s") - prev)
        .withColumn("_g", F.try_divide(F.col("_d"), prev) * F.lit(100.0))
        .select(
            F.col(year).alias(names["year"]),
            F.col(sub).alias(names["sub"]),
            round_half_away("_s", 2).alias(names["sales"]),
            round_half_away("_u", 0).alias(names["units"]),
            round_half_away("_m", 1).alias("avg_margin_pct"),
            round_half_away("_d", 2).alias(names["variance"]),
            round_half_away("_g", 1).alias(names["growth"]),
        )
        .orderBy(names["year"], names["sub"])
    )


def monthly_sales_variance(fact: DataFrame) -> DataFrame:
    """Sales, units and margin per month with change against the previous month that has orders.

    The title promises supply variance; like the original, this compares
    consecutive observed months only.
    """
    return _period_variance(
        fact,
        "order_year",
        "order_month",
        {
            "year": "order_year",
            "sub": "order_month",
            "sales": "total_sales",
            "units": "total_units",
            "variance": "mom_sales_variance",
            "growth": "mom_growth_pct",
        },
    )


def quarterly_sales_variance(fact: DataFrame) -> DataFrame:
    """Quarterly sales, units and margin with change against the previous quarter that has orders.

    There is no plan figure: 'actual' sales are compared with the prior quarter.
    """
    return _period_variance(
        fact,
        "order_year",
        "order_quarter",
        {
            "year": "year",
            "sub": "quarter",
            "sales": "actual_sales",
            "units": "units_sold",
            "variance": "qoq_variance",
            "growth": "qoq_growth_pct",
        },
    )


def _risk_profile(fact: DataFrame, keys: dict[str, str]) -> DataFrame:
    g = fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        exact_sum("sales").alias("_rev"),
        exact_mean("stockout_risk_score").alias("_risk"),
        F.count_if(F.col("stockout_risk_tier") == "High").alias("high_risk_orders"),
    )
    return g.select(
        *[F.col(k).alias(v) for k, v in keys.items()],
        "total_orders",
        round_half_away("_rev", 2).alias("total_revenue"),
        round_half_away("_risk", 3).alias("avg_stockout_risk"),
        F.col("high_risk_orders").cast("long").alias("high_risk_orders"),
        round_half_away(F.col("high_risk_orders") * F.lit(100.0) / F.col("total_orders"), 1).alias("high_risk_pct"),
    )


def stockout_risk_by_category(fact: DataFrame) -> DataFrame:
    """Per category: rows, revenue, mean risk score, and count and share of High-tier rows."""
    out = _risk_profile(fact, {"product_type": "category"})
    return out.orderBy(F.col("avg_stockout_risk").desc_nulls_last(), "category")


def stockout_risk_by_product(fact: DataFrame) -> DataFrame:
    """Per (product, category): rows, revenue, mean risk score, and High-tier count and share."""
    out = _risk_profile(fact, {"product_name": "product", "product_type": "category"})
    return out.orderBy(F.col("avg_stockout_risk").desc_nulls_last(), "product", "category")


def _delay_profile(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("delivery_delay_days").alias("_delay"),
        F.max("delivery_delay_days").alias("_max"),
        F.sum("is_late_delivery").alias("_late"),
        F.avg("is_late_delivery").alias("_rate"),
        exact_sum("sales").alias("_rev"),
    )


def delivery_delay_by_region(fact: DataFrame) -> DataFrame:
    """Per market: shipments, mean and maximum delay, late count and rate, and revenue.

    'Revenue at risk' is all revenue of the market, late or not.
    """
    g = _delay_profile(fact, ["market"])
    return g.select(
        F.col("market").alias("region"),
        F.col("_n").alias("total_shipments"),
        round_half_away("_delay", 1).alias("avg_delay_days"),
        F.col("_max").alias("max_delay_days"),
        F.col("_late").cast("long").alias("late_deliveries"),
        round_half_away(F.col("_rate") * F.lit(100.0), 1).alias("late_delivery_rate_pct"),
        round_half_away("_rev", 2).alias("revenue_at_risk"),
    ).orderBy(F.col("late_delivery_rate_pct").desc_nulls_last(), "region")


def shipping_mode_performance(fact: DataFrame) -> DataFrame:
    """Per shipping mode: rows, mean delay, late count, late rate and revenue."""
    g = _delay_profile(fact, ["ship_mode"])
    return g.select(
        F.col("ship_mode").alias("shipping_mode"),
        F.col("_n").alias("total_orders"),
        round_half_away("_delay", 1).alias("avg_delay_days"),
        F.col("_late").cast("long").alias("late_count"),
        round_half_away(F.col("_rate") * F.lit(100.0), 1).alias("on_time_failure_pct"),
        round_half_away("_rev", 2).alias("total_revenue"),
    ).orderBy(F.col("on_time_failure_pct").desc_nulls_last(), "shipping_mode")


def late_rate_by_market_and_mode(fact: DataFrame) -> DataFrame:
    """Late-delivery rate, mean delay and revenue for every (market, ship mode) pair."""
    g = _delay_profile(fact, ["market", "ship_mode"])
    return g.select(
        "market",
        "ship_mode",
        F.col("_n").alias("lines"),
        round_half_away("_delay", 1).alias("avg_delay_days"),
        F.col("_late").cast("long").alias("late_count"),
        round_half_away(F.col("_late") * F.lit(100.0) / F.col("_n"), 1).alias("late_rate_pct"),
        round_half_away("_rev", 2).alias("total_revenue"),
    ).orderBy("market", "ship_mode")


def monthly_late_rate_trend(fact: DataFrame) -> DataFrame:
    """Lines, mean delay and late rate per observed month."""
    g = _delay_profile(fact.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull()), ["order_year", "order_month"])
    return g.select(
        "order_year",
        "order_month",
        F.col("_n").alias("lines"),
        round_half_away("_delay", 1).alias("avg_delay_days"),
        F.col("_late").cast("long").alias("late_count"),
        round_half_away(F.col("_late") * F.lit(100.0) / F.col("_n"), 1).alias("late_rate_pct"),
    ).orderBy("order_year", "order_month")


def delay_histogram_by_mode(fact: DataFrame) -> DataFrame:
    """Lines per (ship mode, whole-day delay) bin and the bin's share of the mode's known delays."""
    bins = (
        fact.where(F.col("delivery_delay_days").isNotNull())
        .groupBy("ship_mode", "delivery_delay_days")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    # A mode has one row per distinct delay, so this window is small.
    mode_total = F.sum("lines").over(Window.partitionBy("ship_mode"))
    return bins.select(
        "ship_mode",
        F.col("delivery_delay_days").alias("delay_days"),
        "lines",
        round_half_away(F.col("lines") * F.lit(100.0) / mode_total, 2).alias("share_pct"),
    ).orderBy("ship_mode", "delay_days")


def _product_groups(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.col("product_name").alias("product"), F.col("product_type").alias("category")).agg(
        F.count(F.lit(1)).alias("order_count"),
        dec_sum("sales").alias("_rev_dec"),
        exact_sum("quantity").alias("_units"),
        F.avg("profit_margin_pct").alias("_margin"),
    )


def top_products_by_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (product, category) pairs with most revenue and their share of all revenue.

    The share is of all groups' revenue, not cumulative.  Top-k runs as a
    per-partition take-ordered followed by a merge of at most ``n`` rows each.
    """
    g = _product_groups(fact)
    total = scalar_columns(g.agg(F.sum("_rev_dec").cast("double").alias("total")))["total"]
    rev = F.col("_rev_dec").cast("double")
    out = g.select(
        "product",
        "category",
        "order_count",
        round_half_away(rev, 2).alias("total_revenue"),
        round_half_away("_units", 0).alias("total_units"),
        round_half_away("_margin", 1).alias("avg_margin_pct"),
        round_half_away(F.try_divide(rev * F.lit(100.0), total), 2).alias("revenue_share_pct"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), "product", "category").limit(n)


def top_products_per_category(fact: DataFrame, n: int = 10, salt_buckets: int = 64) -> DataFrame:
    """Within each category, the ``n`` products with most revenue and their share of the category.

    Two-stage top-k: products are first ranked inside (category, hash bucket)
    slices, so a category with very many products is spread over many tasks;
    only the local top ``n`` of each slice reach the per-category ranking.
    """
    g = _product_groups(fact).withColumn("_rev", round_half_away(F.col("_rev_dec").cast("double"), 2))
    order = [F.col("_rev").desc_nulls_last(), F.col("product")]
    sliced = g.withColumn("_slice", F.pmod(F.xxhash64("product"), F.lit(salt_buckets)))
    local = sliced.withColumn("_lr", F.row_number().over(Window.partitionBy("category", "_slice").orderBy(*order)))
    candidates = local.where(F.col("_lr") <= n)
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
    top = ranked.where(F.col("rank") <= n)
    cat_total = g.groupBy("category").agg(F.sum("_rev_dec").cast("double").alias("_cat"))
    rev = F.col("_rev_dec").cast("double")
    return (
        top.join(cat_total, "category")
        .select(
            "category",
            F.col("rank").cast("int").alias("rank"),
            "product",
            "order_count",
            F.col("_rev").alias("total_revenue"),
            round_half_away(F.try_divide(rev * F.lit(100.0), F.col("_cat")), 2).alias("category_share_pct"),
        )
        .orderBy("category", "rank")
    )


def revenue_pareto_curve(fact: DataFrame) -> DataFrame:
    """Every (product, category) ranked by revenue with its cumulative share of all revenue."""
    g = fact.groupBy(F.col("product_name").alias("product"), F.col("product_type").alias("category")).agg(
        dec_sum("sales").alias("_rev_dec")
    )
    g = g.withColumn("total_revenue", round_half_away(F.col("_rev_dec").cast("double"), 2))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product"), F.col("category")]
    ranked = rank_with_running_sum(g, order, "_rev_dec", "rank", "_cum")
    total = scalar_columns(g.agg(F.sum("_rev_dec").cast("double").alias("total")))["total"]
    share = F.try_divide(F.col("_cum").cast("double") * F.lit(100.0), total)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "product",
        "category",
        "total_revenue",
        round_half_away(F.when(total != 0, share), 2).alias("cumulative_share_pct"),
    ).orderBy("rank")


def supply_demand_gap(
    fact: DataFrame, critical_delay: float = 5.0, warning_delay: float = 3.0, risk: float = 0.5
) -> DataFrame:
    """Class each (category, market) pair from mean delay and mean risk score.

    Critical: delay above ``critical_delay`` and risk above ``risk``.  Warning:
    delay above ``warning_delay`` or risk above ``risk``.  Otherwise stable.  A
    null mean fails its test.
    """
    g = fact.groupBy("product_type", "market").agg(
        exact_sum("sales").alias("_rev"),
        exact_sum("quantity").alias("_units"),
        F.avg("delivery_delay_days").alias("_delay"),
        F.avg("is_late_delivery").alias("_rate"),
        exact_mean("stockout_risk_score").alias("_risk"),
    )
    d, r = F.col("_delay"), F.col("_risk")
    status = (
        F.when((d > critical_delay) & (r > risk), F.lit(CRITICAL))
        .when((d > warning_delay) | (r > risk), F.lit(WARNING))
        .otherwise(F.lit(STABLE))
    )
    return g.select(
        F.col("product_type").alias("category"),
        F.col("market").alias("region"),
        round_half_away("_rev", 2).alias("total_revenue"),
        round_half_away("_units", 0).alias("units_ordered"),
        round_half_away("_delay", 1).alias("avg_delay_days"),
        round_half_away(F.col("_rate") * F.lit(100.0), 1).alias("late_rate_pct"),
        round_half_away("_risk", 3).alias("avg_stockout_risk"),
        status.alias("supply_demand_status"),
    ).orderBy(
        F.col("avg_stockout_risk").desc_nulls_last(), F.col("avg_delay_days").desc_nulls_last(), "category", "region"
    )


def demand_tier(ratio: Column, peak: float = 1.15, low: float = 0.85) -> Column:
    """Peak above ``peak``, Low below ``low``, otherwise Normal (the edges are Normal).  Without a baseline to compare with, a month is Normal."""
    return (
        F.when(ratio > F.lit(peak), F.lit("Peak Demand"))
        .when(ratio < F.lit(low), F.lit("Low Demand"))
        .otherwise(F.lit("Normal"))
    )


def seasonality_index(fact: DataFrame, peak: float = 1.15, low: float = 0.85) -> DataFrame:
    """Mean line sales per calendar month, pooled over years, indexed to the average month.

    The mean is per line, not a mean of monthly totals.  The baseline is the
    unweighted mean of the (at most twelve) monthly means.
    """
    g = fact.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(exact_mean("sales").alias("_m"))
    ratio = F.try_divide("_m", F.avg("_m").over(Window.partitionBy()))
    return (
        g.withColumn("_ratio", ratio)
        .select(
            F.col("order_month").alias("month"),
            round_half_away("_m", 2).alias("avg_monthly_sales"),
            round_half_away(F.col("_ratio") * F.lit(100.0), 1).alias("seasonality_index"),
            demand_tier(F.col("_ratio"), peak, low).alias("demand_tier"),
        )
        .orderBy("month")
    )


def category_seasonality_index(fact: DataFrame, peak: float = 1.15, low: float = 0.85) -> DataFrame:
    """Seasonality index per category: each month's mean line sales over the category's mean of monthly means."""
    g = (
        fact.where(F.col("order_month").isNotNull())
        .groupBy("product_type", "order_month")
        .agg(exact_mean("sales").alias("_m"))
    )
    # At most twelve rows per category reach this window.
    ratio = F.try_divide("_m", F.avg("_m").over(Window.partitionBy("product_type")))
    return (
        g.withColumn("_ratio", ratio)
        .select(
            F.col("product_type").alias("category"),
            F.col("order_month").alias("month"),
            round_half_away("_m", 2).alias("avg_sales"),
            round_half_away(F.col("_ratio") * F.lit(100.0), 1).alias("seasonality_index"),
            demand_tier(F.col("_ratio"), peak, low).alias("demand_tier"),
        )
        .orderBy("category", "month")
    )


def period_label(year: Column, month: Column) -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.format_string("%04d-%02d", year, month)


def monthly_sales_by_category(fact: DataFrame) -> DataFrame:
    """Month by category sales and units, with each category's share of the month's sales."""
    g = (
        fact.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("order_year", "order_month", "product_type")
        .agg(dec_sum("sales").alias("_s"), exact_sum("quantity").alias("_u"))
    )
    # One row per category present in the month reaches this window.
    month_total = F.sum("_s").over(Window.partitionBy("order_year", "order_month")).cast("double")
    s = F.col("_s").cast("double")
    return g.select(
        period_label(F.col("order_year"), F.col("order_month")).alias("period"),
        F.col("product_type").alias("category"),
        round_half_away(s, 2).alias("total_sales"),
        round_half_away("_u", 0).alias("total_units"),
        round_half_away(F.try_divide(s * F.lit(100.0), month_total), 2).alias("month_share_pct"),
    ).orderBy("period", "category")


def yoy_monthly_growth(fact: DataFrame) -> DataFrame:
    """Monthly sales against the same month one calendar year earlier."""
    g = (
        fact.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull())
        .groupBy("order_year", "order_month")
        .agg(exact_sum("sales").alias("_s"))
    )
    w = Window.partitionBy("order_month").orderBy("order_year")
    prior = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("_s").over(w))
    g = g.withColumn("_p", prior)
    growth = F.try_divide((F.col("_s") - F.col("_p")) * F.lit(100.0), F.col("_p"))
    return g.select(
        "order_year",
        "order_month",
        round_half_away("_s", 2).alias("total_sales"),
        round_half_away("_p", 2).alias("prior_year_sales"),
        round_half_away(growth, 1).alias("yoy_growth_pct"),
    ).orderBy("order_year", "order_month")


def stockout_risk_by_market(fact: DataFrame) -> DataFrame:
    """Per market: rows, revenue, mean risk score, and count and share of High-tier rows."""
    out = _risk_profile(fact, {"market": "region"})
    return out.orderBy(F.col("avg_stockout_risk").desc_nulls_last(), "region")


def top_customers_by_revenue(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with most revenue: orders, lines, units, revenue and share of all revenue.

    Orders are counted exactly: lines are first reduced to one row per
    (customer, order), so the distinct count never holds a customer's orders
    in one hash set, and a customer with very many lines is combined map-side.
    """
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("quantity").cast(SUM_TYPE)).alias("_units"),
        dec_sum("sales").alias("_rev"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("lines"),
        F.sum("_units").cast("double").alias("_units"),
        F.sum("_rev").alias("_rev_dec"),
    )
    total = scalar_columns(per_customer.agg(F.sum("_rev_dec").cast("double").alias("total")))["total"]
    rev = F.col("_rev_dec").cast("double")
    out = per_customer.select(
        "customer_id",
        "orders",
        "lines",
        round_half_away("_units", 0).alias("total_units"),
        round_half_away(rev, 2).alias("total_revenue"),
        round_half_away(F.try_divide(rev * F.lit(100.0), total), 2).alias("revenue_share_pct"),
    )
    return out.orderBy(F.col("total_revenue").desc_nulls_last(), "customer_id").limit(n)
