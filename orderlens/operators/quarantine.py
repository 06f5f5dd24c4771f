"""Find order lines that would distort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timeparse import parse_timestamp


def with_problems(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``problems``, the sorted names of what is wrong with each landed line; empty for a good one.

    A line that has not shipped is fine, and so are missing amounts, which
    cleaning fills.
    """
    known = products.select("product_id", F.lit(True).alias("_known")).distinct()
    ordered, shipped = parse_timestamp(F.col("order_date")), parse_timestamp(F.col("ship_date"))
    checks = {
        "no_order_date": ordered.isNull(),
        "ordered_after_landing": ordered > F.col("ingested_at"),
        "shipped_before_order": shipped < ordered,
        "unknown_product": F.col("_known").isNull(),
        "unreadable_ship_date": F.col("ship_date").isNotNull() & shipped.isNull(),
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in checks.items()]))
    return lines.join(known, "product_id", "left").select(*lines.columns, found.alias("problems"))
