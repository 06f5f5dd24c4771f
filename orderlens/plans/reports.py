"""Planning reports over the order fact, one job per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import analytics
from orderlens.plans.flows import clean_lines, fact_rows
from orderlens.plans.star_schema import published_fact
from orderlens.sources.tables import read_table, write_table

PUBLISHED_REPORTS = {
    "monthly_sales_variance": analytics.monthly_sales_variance,
    "stockout_risk_by_category": analytics.stockout_risk_by_category,
    "delivery_delay_by_region": analytics.delivery_delay_by_region,
    "quarterly_sales_variance": analytics.quarterly_sales_variance,
    "top_products_by_revenue": analytics.top_products_by_revenue,
    "supply_demand_gap": analytics.supply_demand_gap,
    "shipping_mode_performance": analytics.shipping_mode_performance,
    "seasonality_index": analytics.seasonality_index,
}


def monthly_sales_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, units and margin, with change and growth against the previous month that has orders."""
    return analytics.monthly_sales_variance(fact_rows(spark, data_dir))


def quarterly_sales_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly sales, units and margin, with change and growth against the previous quarter that has orders."""
    return analytics.quarterly_sales_variance(fact_rows(spark, data_dir))


def stockout_risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: lines, revenue, mean stock-out risk, and count and share of High-risk lines."""
    return analytics.stockout_risk_by_category(fact_rows(spark, data_dir))


def stockout_risk_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (product, category): lines, revenue, mean stock-out risk, and High-risk count and share."""
    return analytics.stockout_risk_by_product(fact_rows(spark, data_dir))


def delivery_delay_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: shipments, mean and maximum delay, late count and rate, and revenue."""
    return analytics.delivery_delay_by_region(fact_rows(spark, data_dir))


def shipping_mode_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipping mode: lines, mean delay, late count and rate, and revenue."""
    return analytics.shipping_mode_performance(fact_rows(spark, data_dir))


def late_rate_by_market_and_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate, mean delay and revenue for every (market, shipping mode) pair."""
    return analytics.late_rate_by_market_and_mode(fact_rows(spark, data_dir))


def monthly_late_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, mean delay and late rate per observed month."""
    return analytics.monthly_late_rate_trend(fact_rows(spark, data_dir))


def delay_histogram_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per whole-day delay per shipping mode, with each bin's share of the mode."""
    return analytics.delay_histogram_by_mode(fact_rows(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (product, category) pairs with most revenue and their share of all revenue."""
    return analytics.top_products_by_revenue(fact_rows(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with most revenue in each category and their share of it."""
    return analytics.top_products_per_category(fact_rows(spark, data_dir))


def revenue_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (product, category) ranked by revenue with its cumulative share of all revenue."""
    return analytics.revenue_pareto_curve(fact_rows(spark, data_dir))


def supply_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical, warning or stable class for every (category, market) pair from mean delay and risk."""
    return analytics.supply_demand_gap(fact_rows(spark, data_dir))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line sales per calendar month, indexed to the average month, with a demand tier."""
    return analytics.seasonality_index(fact_rows(spark, data_dir))


def category_seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonality index computed separately within each category."""
    return analytics.category_seasonality_index(fact_rows(spark, data_dir))


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by category sales and units with each category's share of the month."""
    return analytics.monthly_sales_by_category(fact_rows(spark, data_dir))


def yoy_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales against the same month one year earlier."""
    return analytics.yoy_monthly_growth(fact_rows(spark, data_dir))


def stockout_risk_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: lines, revenue, mean stock-out risk, and High-risk count and share."""
    return analytics.stockout_risk_by_market(fact_rows(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty customers with most revenue, with orders, lines, units and share."""
    return analytics.top_customers_by_revenue(clean_lines(spark, data_dir))


def run_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight reports from the stored order fact, write each as a table of its name and count their rows."""
    fact = published_fact(spark, data_dir)
    for name, report in PUBLISHED_REPORTS.items():
        write_table(report(fact), name)
    counts = [(name, read_table(spark, name).count()) for name in PUBLISHED_REPORTS]
    return spark.createDataFrame(counts, "report string, row_count long")
