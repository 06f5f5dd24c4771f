"""Feature jobs, the star schema and the batch ETL entry point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import features, star
from orderlens.plans.flows import clean_lines, enriched_lines, unfilled_lines
from orderlens.sources.order_lines import LINE_VERSION_KEY, source_version
from orderlens.sources.fact import read_fact_table
from orderlens.sources.tables import (
    read_table,
    set_table_source,
    table_source,
    write_csv_table,
    write_table,
)

CLEAN_EXPORT_TABLE = "clean_order_lines_export"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year, month, quarter, ISO week and weekday of each clean line."""
    out = features.add_calendar_features(unfilled_lines(spark, data_dir))
    return out.select(*LINE_VERSION_KEY, "order_year", "order_month", "order_quarter", "order_week", "order_dayofweek")


def delivery_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day delivery delay and late flag of each clean line."""
    out = features.add_delivery_delay(unfilled_lines(spark, data_dir))
    return out.select(*LINE_VERSION_KEY, "delivery_delay_days", "is_late_delivery")


def unit_economics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per unit and profit margin of each clean line."""
    out = features.add_unit_economics(clean_lines(spark, data_dir))
    return out.select(*LINE_VERSION_KEY, "revenue_per_unit", "profit_margin_pct")


def stockout_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-out risk score and tier of each clean line."""
    out = features.add_stockout_risk(clean_lines(spark, data_dir))
    return out.select(*LINE_VERSION_KEY, "stockout_risk_score", "stockout_risk_tier")


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with every calendar, delivery, unit-economics and risk feature."""
    return enriched_lines(spark, data_dir)


def _written(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    write_table(df, name, partition_by)
    return read_table(spark, name, df.columns)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact (partitioned by order_year) and return it as written."""
    version = source_version(spark, data_dir)
    return publish_fact(spark, enriched_lines(spark, data_dir), version)


def publish_fact(spark: SparkSession, enriched: DataFrame, version: object) -> DataFrame:
    """Replace the order fact, noting the version of the lines behind it, and return it as written."""
    fact = _written(spark, star.fact_orders(enriched), "fact_orders", ("order_year",))
    set_table_source(spark, "fact_orders", version)
    return fact


def published_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order fact; it is built first when it is missing or its order lines have changed since."""
    if table_source(spark, "fact_orders") != str(source_version(spark, data_dir)):
        fact_orders(spark, data_dir)
    return read_fact_table(spark, view=None)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category dimension (dense ids by code point) and return it as written."""
    return _written(spark, star.dim_product(unfilled_lines(spark, data_dir)), "dim_product")


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the market dimension (dense ids by code point) and return it as written."""
    return _written(spark, star.dim_region(unfilled_lines(spark, data_dir)), "dim_region")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension of distinct order times and return it as written."""
    return _written(spark, star.dim_date(unfilled_lines(spark, data_dir)), "dim_date")


def export_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched lines as a CSV table with a header; report rows and columns written."""
    enriched, written = enriched_lines(spark, data_dir), Observation()
    write_csv_table(enriched.observe(written, F.count(F.lit(1)).alias("rows")), CLEAN_EXPORT_TABLE)
    return spark.createDataFrame([(written.get["rows"], len(enriched.columns))], "rows_written long, columns_written int")


def run_etl_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw lines, clean and enrich them once, replace the star schema and the CSV export.

    Fails naming the path, before writing anything, when the input is missing.
    Returns the row count of each written table.
    """
    version = source_version(spark, data_dir)
    counts = publish_star_schema(spark, enriched_lines(spark, data_dir))
    set_table_source(spark, "fact_orders", version)
    return counts


def publish_star_schema(spark: SparkSession, enriched: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replace the fact (partitioned by order_year when there are rows), the dimensions and the CSV export.

    A dimension whose column the lines lack is left out.  The enriched lines are computed once and kept while the outputs are
    written.  ``keys`` are further columns of the fact.  Returns the row count of each table as written.
    """
    enriched = enriched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fact = star.fact_orders(enriched, keys)
        # An empty partitioned write keeps no schema, so an empty fact is written unpartitioned.
        fact_parts = ("order_year",) if "order_year" in fact.columns and not fact.isEmpty() else ()
        dimensions = {
            "dim_product": ("product_type", star.dim_product),
            "dim_region": ("market", star.dim_region),
            "dim_date": ("order_date", star.dim_date),
        }
        tables = {"fact_orders": (fact, fact_parts)}
        tables |= {name: (build(enriched), ()) for name, (needed, build) in dimensions.items() if needed in enriched.columns}
        for name, (df, parts) in tables.items():
            write_table(df, name, parts)
        write_csv_table(enriched, CLEAN_EXPORT_TABLE)
    finally:
        enriched.unpersist()
    counts = [(name, read_table(spark, name).count()) for name in tables]
    return spark.createDataFrame(counts, "table_name string, row_count long")
