"""The product catalog: one row per product id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.sources.order_lines import read_parquet_checked

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)


def products_path(data_dir: str) -> str:
    """Where a data folder keeps the product catalog."""
    return f"{data_dir.rstrip('/')}/products.parquet"


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read the product catalog with its declared schema; fails naming a missing path."""
    return read_parquet_checked(spark, path, PRODUCT_SCHEMA)
