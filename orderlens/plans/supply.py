"""Jobs that set order lines against deliveries, stock and the catalog, and the gate behind the landing zone."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import baskets, cleaning, customers, deliveries, demand_plan, name_match, quarantine, replenishment, revisions
from orderlens.operators.current_lines import latest_versions
from orderlens.plans.flows import clean_lines, deduped_lines, enriched_lines, raw_lines, unfilled_lines
from orderlens.session import reliable_checkpoint
from orderlens.sources.catalog import products_path, read_products
from orderlens.sources.order_lines import LINE_VERSION_KEY, read_parquet_checked
from orderlens.sources.tables import read_table, write_table

QUARANTINE_TABLE, ACCEPTED_TABLE = "quarantined_order_lines", "accepted_order_lines"
REPLENISHMENT_TABLE = "replenishment_report"
CUSTOMER_SKETCHES, DEMAND_PLAN, UNMATCHED_NAMES = "daily_customer_sketches", "demand_plan", "unmatched_product_names"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_checked(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


def quarantine_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines with a problem to the quarantine table and all others to the accepted one; return the problems."""
    lines = deduped_lines(spark, data_dir)
    checked = quarantine.with_problems(lines, read_products(spark, products_path(data_dir)))
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(checked.where("size(problems) > 0"), QUARANTINE_TABLE)
        write_table(checked.where("size(problems) = 0").select(*lines.columns), ACCEPTED_TABLE)
    finally:
        checked.unpersist()
    return read_table(spark, QUARANTINE_TABLE).select(*LINE_VERSION_KEY, F.explode("problems").alias("problem"))


def sales_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per order month as they stood at the end of each landing month."""
    return revisions.sales_revision_history(cleaning.parse_date_columns(deduped_lines(spark, data_dir), ["order_date"]))


def _delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = unfilled_lines(spark, data_dir).select(*LINE_VERSION_KEY, "market", "ship_mode", "product_type", "order_date")
    return deliveries.with_promised_delay(latest_versions(lines), _table(spark, data_dir, "deliveries"))


def promised_date_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay of every line against its promised delivery date."""
    return _delivered_lines(spark, data_dir).select(
        "line_id", "market", "ship_mode", "promised_date", "delivered_at", "promise_delay_days", "is_late_delivery"
    )


def late_delivery_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a held-out line misses its promised date, from what is known when it is ordered."""
    return deliveries.late_probabilities(_delivered_lines(spark, data_dir))


def weekly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units and sales per product with a six-week forecast."""
    return replenishment.weekly_demand(latest_versions(clean_lines(spark, data_dir)))


def run_replenishment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the report of expected shortfalls per active product, and return it as written."""
    products = read_products(spark, products_path(data_dir))
    report = replenishment.replenishment(products, _table(spark, data_dir, "stock_levels"), weekly_demand_series(spark, data_dir))
    write_table(report, REPLENISHMENT_TABLE)
    return read_table(spark, REPLENISHMENT_TABLE)


def risk_tier_vs_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of order lines followed by a stock-out of their product, per stock-out risk tier."""
    return replenishment.stockouts_by_tier(enriched_lines(spark, data_dir), _table(spark, data_dir, "stock_levels"))


def stock_turnover_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product's stock was sold per quarter, and how often warehouses were out of it."""
    lines = latest_versions(clean_lines(spark, data_dir))
    return replenishment.turnover_by_quarter(lines, _table(spark, data_dir, "stock_levels"))


def delivery_time_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines still undelivered after each number of days, per carrier and shipping mode."""
    lines = unfilled_lines(spark, data_dir).select(*LINE_VERSION_KEY, "ship_mode", "order_date")
    return deliveries.undelivered_shares(latest_versions(lines), _table(spark, data_dir, "deliveries"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that many orders share, as rules from all but one of them to that one."""
    return baskets.products_bought_together(raw_lines(spark, data_dir).select("order_id", "product_id"))


def active_customers_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored daily customer sketches and count the customers of the last 7, 30 and 365 days from them."""
    write_table(customers.daily_customer_sketches(unfilled_lines(spark, data_dir)), CUSTOMER_SKETCHES)
    return customers.active_customers(read_table(spark, CUSTOMER_SKETCHES))


def run_demand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the plan of monthly sales per product, category, department and in total, and return it as written."""
    lines = latest_versions(clean_lines(spark, data_dir)).where("order_date <= ingested_at")
    write_table(demand_plan.demand_plan(lines, read_products(spark, products_path(data_dir))), DEMAND_PLAN)
    return read_table(spark, DEMAND_PLAN)


def match_typed_products(spark: SparkSession, typed: DataFrame, data_dir: str) -> DataFrame:
    """The catalog products nearest to each ``typed_name``; names without one go to a table for review."""
    matched = reliable_checkpoint(name_match.match_products(typed, read_products(spark, products_path(data_dir))))
    write_table(typed.select("typed_name").distinct().join(matched, "typed_name", "left_anti"), UNMATCHED_NAMES)
    return matched
