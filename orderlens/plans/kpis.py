"""KPI jobs over the order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import kpis
from orderlens.plans.flows import fact_rows, unfilled_lines


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures in one row: revenue, monthly mean, profit, units, delay, late rate, median margin."""
    return kpis.kpi_summary(fact_rows(spark, data_dir))


def kpi_summary_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures for every market."""
    return kpis.kpi_summary_by_market(fact_rows(spark, data_dir))


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per stock-out risk tier."""
    return kpis.risk_tier_distribution(fact_rows(spark, data_dir))


def regional_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen markets with most sales, with line count, mean delay and late rate."""
    return kpis.regional_breakdown(fact_rows(spark, data_dir))


def approx_median_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median profit margin from a mergeable quantile sketch, for very large facts."""
    return kpis.approx_median_margin(fact_rows(spark, data_dir))


def approx_delay_quantiles_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay percentiles (50th, 90th, 99th) per market from quantile sketches."""
    return kpis.approx_delay_quantiles_by_market(fact_rows(spark, data_dir))


def approx_distinct_orders_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and customers per market from HyperLogLog sketches, exact when small."""
    return kpis.approx_distinct_by_market(unfilled_lines(spark, data_dir))
