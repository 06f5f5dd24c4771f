"""Jobs over landed order lines: loading, de-duplication, parsing, filling and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import cleaning
from orderlens.operators.current_lines import latest_versions, merge_latest, read_current
from orderlens.plans.flows import clean_lines, deduped_lines, raw_lines
from orderlens.session import source_tag
from orderlens.sources.order_lines import LINE_VERSION_KEY, ORDER_LINE_SCHEMA, order_lines_path
from orderlens.sources.tables import table_location


def load_raw_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with the declared schema; missing-value tokens and NaN are null."""
    return raw_lines(spark, data_dir)


def drop_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of every line delivered more than once."""
    return deduped_lines(spark, data_dir)


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and ship times parsed from text; unreadable values are null."""
    parsed = cleaning.parse_date_columns(deduped_lines(spark, data_dir))
    return parsed.select(*LINE_VERSION_KEY, "order_date", "ship_date")


def impute_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, quantity and profit with gaps filled by each column's exact median."""
    filled = cleaning.impute_medians(deduped_lines(spark, data_dir))
    return filled.select(*LINE_VERSION_KEY, "sales", "quantity", "profit")


def approx_median_imputation(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Fill values from a quantile sketch (rank error at most n / accuracy) and the exact null counts."""
    d = deduped_lines(spark, data_dir)
    cols = list(cleaning.IMPUTED_COLUMNS)
    agg = d.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m_{c}") for c in cols],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").cast("long").alias("nulls_filled"), F.col(f"m_{c}").alias("fill_value")) for c in cols]
    )
    return agg.select(F.explode(entries).alias("e")).select("e.column", "e.nulls_filled", "e.fill_value")


def fill_and_trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields filled with 'Unknown' and stripped of surrounding Unicode white space."""
    trimmed = cleaning.fill_and_trim(deduped_lines(spark, data_dir))
    return trimmed.select(*LINE_VERSION_KEY, *cleaning.LABEL_COLUMNS)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis-ready lines: de-duplicated, dates parsed, numeric gaps filled, text trimmed."""
    return clean_lines(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, duplicates removed, rows kept, and per numeric column the nulls filled and median."""
    raw = raw_lines(spark, data_dir)
    return cleaning.cleaning_audit(raw, cleaning.drop_duplicate_lines(raw))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after ordering lines land, per landing month."""
    d = cleaning.parse_date_columns(deduped_lines(spark, data_dir), ["order_date"])
    d = d.where(F.col("order_date").isNotNull())
    lag = F.floor(F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("ingested_at")) / F.lit(86_400_000_000.0))
    return (
        d.withColumn("_lag", lag.cast("int"))
        .groupBy(F.date_format("ingested_at", "yyyy-MM").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max("_lag").alias("max_lag_days"),
            F.count_if(F.col("_lag") > 7).alias("over_7_days"),
            F.count_if(F.col("_lag") > 30).alias("over_30_days"),
        )
        .orderBy("period")
    )


def upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the de-duplicated lines into the current-lines table and return it (latest version per line)."""
    location = table_location(spark, f"current_order_lines_{source_tag(order_lines_path(data_dir))}")
    merge_latest(spark, location, cleaning.drop_copies_by_line(raw_lines(spark, data_dir)))
    return read_current(spark, location, ORDER_LINE_SCHEMA)


def latest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every line, computed without a table (for checks of the merge)."""
    return latest_versions(deduped_lines(spark, data_dir))
