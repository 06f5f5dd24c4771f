"""Landed order lines: declared schema and the missing-value rule."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("market", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount_rate", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]
# A line version is identified by (line_id, ingested_at): equal pairs are copies.
LINE_VERSION_KEY = ["line_id", "ingested_at"]
TEXT_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
DOUBLE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
# Text columns that cleaning fills and trims (dates are parsed instead).
LABEL_COLUMNS = ["product_name", "product_type", "market", "country", "city", "ship_mode", "source_file"]


def order_lines_path(data_dir: str) -> str:
    """Where a data folder keeps its landed order lines."""
    return f"{data_dir.rstrip('/')}/order_lines.parquet"


def source_version(spark: SparkSession, data_dir: str) -> int | None:
    """A checksum of the names, sizes and modification times of the files with order lines."""
    files = read_parquet_checked(spark, order_lines_path(data_dir)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return files.distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]


def read_parquet_checked(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, failing with an error that names the path when it is missing."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"input not found: {path}") from exc
        raise


def apply_missing_rule(df: DataFrame) -> DataFrame:
    """Exact missing-value tokens in text columns and NaN in double columns become null."""
    from orderlens.functions.text import null_missing_tokens

    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = null_missing_tokens(c)
        elif isinstance(f.dataType, T.DoubleType):
            c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
        exprs.append(c.alias(f.name))
    return df.select(*exprs)


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed order lines with the declared schema and apply the missing-value rule.

    No row is dropped or added; date text is left unparsed.
    """
    raw = read_parquet_checked(spark, path, ORDER_LINE_SCHEMA)
    return apply_missing_rule(raw.select(*ORDER_LINE_COLUMNS))
