"""Jobs that check and roll up order lines against the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import catalog
from orderlens.plans.flows import clean_lines, unfilled_lines
from orderlens.sources.catalog import products_path, read_products


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_products(spark, products_path(data_dir))


def sales_by_catalog_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and sales for every catalog product, including unsold ones."""
    return catalog.sales_by_catalog_product(clean_lines(spark, data_dir), _products(spark, data_dir))


def category_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose typed category differs from their product's catalog category."""
    return catalog.category_mismatch_report(unfilled_lines(spark, data_dir), _products(spark, data_dir))


def department_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines, sales and units per catalog department."""
    return catalog.department_monthly_sales(clean_lines(spark, data_dir), _products(spark, data_dir))
