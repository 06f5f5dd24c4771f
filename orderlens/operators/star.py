"""Star schema: product and market dimensions, the date dimension and the order fact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.ids import dense_ids

FACT_COLUMNS = [
    "line_id",
    "ingested_at",
    "order_date",
    "product_type",
    "product_name",
    "market",
    "ship_mode",
    "sales",
    "quantity",
    "profit",
    "delivery_delay_days",
    "is_late_delivery",
    "revenue_per_unit",
    "profit_margin_pct",
    "stockout_risk_score",
    "stockout_risk_tier",
    "order_year",
    "order_month",
    "order_quarter",
    "order_week",
]


def dim_product(clean: DataFrame) -> DataFrame:
    """Distinct cleaned categories numbered 0.. by ascending code point."""
    return dense_ids(clean, "product_type", "product_id")


def dim_region(clean: DataFrame) -> DataFrame:
    """Distinct cleaned markets numbered 0.. by ascending code point."""
    return dense_ids(clean, "market", "region_id")


def dim_date(clean: DataFrame, ts: str = "order_date") -> DataFrame:
    """One row per distinct non-null order timestamp (not a gap-free calendar)."""
    d = clean.select(F.col(ts).alias("date")).where(F.col("date").isNotNull()).distinct()
    return d.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("week"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "EEEE").alias("day_of_week"),
    )


def fact_orders(enriched: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Project ``keys`` and the fact columns that exist (in fact order); one row per enriched line version."""
    return enriched.select(*keys, *[c for c in FACT_COLUMNS if c in enriched.columns and c not in keys])
