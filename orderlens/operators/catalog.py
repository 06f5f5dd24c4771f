"""Order lines against the product catalog.

Lines are aggregated per product (map-side combined, so the hottest product is
reduced on every executor) before they meet the catalog; the join then sees one
row per product or (period, product).  Spark picks the join from the sizes it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import SUM_TYPE, round_half_away
from orderlens.operators.analytics import period_label

def sales_by_catalog_product(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalog product with its lines, units and sales (0 when it sold nothing)."""
    per_product = clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("quantity").cast(SUM_TYPE)).alias("_units"),
        F.sum(F.col("sales").cast(SUM_TYPE)).alias("_sales"),
    )
    cat = products.select("product_id", "product_name", "product_type", "department")
    return (
        cat.join(per_product, "product_id", "left")
        .select(
            "product_id",
            "product_name",
            "product_type",
            "department",
            F.coalesce("_lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce(F.col("_units").cast("double"), F.lit(0.0)).alias("units"),
            F.coalesce(round_half_away(F.col("_sales").cast("double"), 2), F.lit(0.0)).alias("total_sales"),
        )
        .orderBy("product_id")
    )


def category_mismatch_report(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose cleaned category differs (exactly, case-sensitive) from their product's catalog category."""
    per_pair = clean.groupBy("product_id", F.col("product_type").alias("line_type")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    cat = products.select("product_id", F.col("product_type").alias("catalog_type"))
    return (
        per_pair.join(cat, "product_id")
        .where(F.col("catalog_type") != F.col("line_type"))
        .groupBy("catalog_type", "line_type")
        .agg(F.sum("_n").cast("long").alias("lines"))
        .orderBy("catalog_type", "line_type")
    )


def department_monthly_sales(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly lines, sales and units per catalog department; lines without a catalog product are left out."""
    ts = F.col("order_date")
    per_product = (
        clean.where(ts.isNotNull())
        .groupBy(period_label(F.year(ts), F.month(ts)).alias("period"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.col("sales").cast(SUM_TYPE)).alias("_s"),
            F.sum(F.col("quantity").cast(SUM_TYPE)).alias("_u"),
        )
    )
    cat = products.select("product_id", "department")
    return (
        per_product.join(cat, "product_id")
        .groupBy("period", "department")
        .agg(F.sum("_n").cast("long").alias("lines"), F.sum("_s").alias("_s"), F.sum("_u").alias("_u"))
        .select(
            "period",
            "department",
            "lines",
            round_half_away(F.col("_s").cast("double"), 2).alias("total_sales"),
            round_half_away(F.col("_u").cast("double"), 0).alias("total_units"),
        )
        .orderBy("period", "department")
    )
