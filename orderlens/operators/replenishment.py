"""Weekly demand per product, its forecast, and what that means for the stock on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import SUM_TYPE, exact_sum, round_half_away
from orderlens.functions.scalars import scalar_columns
from orderlens.session import reliable_checkpoint

FORECAST_WEEKS = 6


def weekly_demand(lines: DataFrame, weeks_ahead: int = FORECAST_WEEKS) -> DataFrame:
    """Units and sales per product and week (from Monday), followed by a straight-line forecast.

    The line runs through the product's weeks from its first one to the last
    week in which any product sold; weeks without lines count as 0.  ``lines``
    holds one version per line; those without an order time, or ordered after
    they landed, are left out.
    """
    measures = ("units", "sales")
    weekly = reliable_checkpoint(
        lines.where("order_date <= ingested_at")
        .groupBy("product_id", F.to_date(F.date_trunc("week", "order_date")).alias("week_start"))
        .agg(*[F.coalesce(exact_sum(c), F.lit(0.0)).alias(m) for c, m in zip(("quantity", "sales"), measures, strict=True)])
    )
    last = scalar_columns(weekly.agg(F.max("week_start").alias("last")))["last"]
    first = weekly.groupBy("product_id").agg(F.min("week_start").alias("first"))
    x = F.date_diff("week_start", "first") / 7
    fits = (
        weekly.join(first, "product_id")
        .groupBy("product_id", "first")
        .agg(*[F.sum(m).alias(m) for m in measures], *[F.sum(x * F.col(m)).alias(f"x_{m}") for m in measures])
        .withColumn("last", last)
        .withColumn("n", F.date_diff("last", "first") / 7 + 1)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))))
    )
    n, middle = F.col("n"), (F.col("n") - 1) / 2
    spread = n * (n * n - 1) / 12

    def ahead(m: str):
        slope = F.coalesce(F.try_divide(F.col(f"x_{m}") - middle * F.col(m), spread), F.lit(0.0))
        return (F.col(m) / n + slope * (n - 1 + F.col("ahead") - middle)).alias(m)

    forecast = fits.select(
        "product_id", F.date_add("last", F.col("ahead") * 7).alias("week_start"), F.lit("forecast").alias("type"), *map(ahead, measures)
    )
    return weekly.select("product_id", "week_start", F.lit("actual").alias("type"), *measures).unionByName(forecast)


def replenishment(products: DataFrame, stock_levels: DataFrame, demand: DataFrame) -> DataFrame:
    """Stock on hand of each active product against its forecast weeks: the shortfall and the week it runs out."""
    latest = (
        stock_levels.where("on_hand is not null")
        .groupBy("product_id", "warehouse_id")
        .agg(F.max_by("on_hand", "stock_day").alias("on_hand"))
    )
    on_hand = latest.groupBy("product_id").agg(F.sum("on_hand").alias("on_hand"))
    so_far = F.sum(F.greatest("units", F.lit(0.0))).over(Window.partitionBy("product_id").orderBy("week_start"))
    weeks = demand.where("type = 'forecast'").select("product_id", "week_start", so_far.alias("needed"))
    stock = F.coalesce("on_hand", F.lit(0))
    return (
        products.where("is_active")
        .select("product_id")
        .join(on_hand, "product_id", "left")
        .join(weeks, "product_id", "left")
        .groupBy("product_id", "on_hand")
        .agg(
            F.coalesce(F.max("needed"), F.lit(0.0)).alias("forecast_units"),
            F.min(F.when(F.col("needed") > stock, F.col("week_start"))).alias("runs_out_week"),
        )
        .select(
            "product_id",
            "on_hand",
            "forecast_units",
            F.greatest(F.col("forecast_units") - stock, F.lit(0.0)).alias("shortfall_units"),
            "runs_out_week",
        )
    )


def stockouts_by_tier(lines: DataFrame, stock_levels: DataFrame, days: int = 30) -> DataFrame:
    """How often a warehouse ran out of the product on the order day or within ``days`` after it, per risk tier.

    Orders and stock changes of a product are put on one timeline.  A running
    sum tells how many warehouses are, or will soon be, without stock; no order
    is compared with single stock records.
    """
    orders = lines.where("stockout_risk_tier is not null and order_date is not null").groupBy(
        "product_id", F.to_date("order_date").alias("day"), "stockout_risk_tier"
    ).agg(F.count("*").alias("lines"))
    records = stock_levels.where("on_hand is not null").select("warehouse_id", "product_id", "stock_day", "on_hand").distinct()
    until = F.lead("stock_day").over(Window.partitionBy("warehouse_id", "product_id").orderBy("stock_day"))
    empty = F.col("on_hand") <= 0

    def change(day, known: int, out: int):
        return F.struct(day.alias("day"), F.lit(known).alias("known"), F.lit(out).alias("out"))

    changes = records.withColumn("until", until).select(
        "product_id",
        F.inline(
            F.array(
                change(F.col("stock_day"), 1, 0),
                change(F.when(empty, F.date_sub("stock_day", days)), 0, 1),
                change(F.when(empty, F.col("until")), 0, -1),
            )
        ),
    )
    changes = changes.where("day is not null").groupBy("product_id", "day").agg(F.sum("known").alias("known"), F.sum("out").alias("out"))
    so_far = Window.partitionBy("product_id").orderBy("day")
    timeline = orders.unionByName(changes, allowMissingColumns=True).select(
        "stockout_risk_tier", "lines", F.sum("known").over(so_far).alias("known"), F.sum("out").over(so_far).alias("out")
    )
    counted = timeline.where("lines is not null and known > 0").groupBy("stockout_risk_tier").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum(F.when(F.col("out") > 0, F.col("lines"))), F.lit(0)).alias("stockout_lines")
    )
    pct = round_half_away(F.col("stockout_lines") * F.lit(100.0) / F.col("lines"), 1)
    return counted.withColumn("stockout_pct", pct).orderBy("stockout_risk_tier")


def turnover_by_quarter(lines: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """How often each product's average stock is sold per quarter, and how often warehouses were without it.

    A stock record holds until the warehouse's next one, the last until the end
    of the table.  Records are weighted by the days they hold in a quarter, so no
    day is written out.  Only days on which some warehouse's stock is known
    count.  ``lines`` holds one version per line; those ordered after they landed are left out.
    """
    end = scalar_columns(stock_levels.agg(F.max("stock_day").alias("end")))["end"]
    known = stock_levels.where("on_hand is not null").select("warehouse_id", "product_id", "stock_day", "on_hand").distinct()
    following = F.lead("stock_day").over(Window.partitionBy("warehouse_id", "product_id").orderBy("stock_day"))
    held = known.withColumn("last_day", F.coalesce(F.date_sub(following, 1), end))
    quarters = F.explode(F.sequence(F.to_date(F.date_trunc("quarter", "stock_day")), "last_day", F.expr("INTERVAL 3 MONTHS")))
    parts = held.withColumn("quarter_start", quarters)
    first_day = F.greatest("stock_day", "quarter_start")
    quarter_end = F.date_sub(F.add_months("quarter_start", 3), 1)
    days = F.date_diff(F.least("last_day", quarter_end), first_day) + 1
    # Once some warehouse's stock is known it stays known, so the known days of a quarter are one stretch to its end.
    stock = parts.groupBy("product_id", "quarter_start").agg(
        F.min(first_day).alias("known_from"),
        F.max(F.least("last_day", quarter_end)).alias("known_to"),
        F.sum(F.col("on_hand").cast("long") * days).alias("unit_days"),
        F.sum(days).alias("record_days"),
        F.sum(F.when(F.col("on_hand") <= 0, days).otherwise(0)).alias("empty_days"),
    )
    ordered = lines.where("order_date <= ingested_at").select(
        "product_id", F.to_date("order_date").alias("day"), F.to_date(F.date_trunc("quarter", "order_date")).alias("quarter_start"), "quantity"
    )
    daily = ordered.groupBy("product_id", "quarter_start", "day").agg(F.sum(F.col("quantity").cast(SUM_TYPE)).alias("units"))
    sold = F.when(F.col("day").between(F.col("known_from"), F.col("known_to")), F.col("units"))
    average = F.col("unit_days") / (F.date_diff("known_to", "known_from") + 1)
    measures = ["known_from", "known_to", "unit_days", "record_days", "empty_days"]
    return (
        stock.join(daily, ["product_id", "quarter_start"], "left")
        .groupBy("product_id", "quarter_start", *measures)
        .agg(F.coalesce(F.sum(sold).cast("double"), F.lit(0.0)).alias("units_sold"))
        .select(
            "product_id",
            "quarter_start",
            average.alias("avg_on_hand"),
            (F.col("empty_days") * F.lit(100.0) / F.col("record_days")).alias("out_of_stock_pct"),
            "units_sold",
            F.try_divide("units_sold", average).alias("turnover"),
        )
    )
