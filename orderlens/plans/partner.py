"""Partner feed ingestion and the fact over both order sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import cleaning, features, roles
from orderlens.plans.flows import deduped_lines
from orderlens.sources.partner import PARTNER_KEY, partner_lines_path, read_partner_lines
from orderlens.sources.tables import read_table, write_table

PARTNER_TABLE = "partner_lines_conformed"
UNIFIED_TABLE = "unified_fact_orders"
PARTNER_COLUMNS = [
    "order_ref",
    "line_no",
    "order_date",
    "ship_date",
    "product_type",
    "product_name",
    "market",
    "ship_mode",
    "sales",
    "quantity",
    "profit",
]
# Partner columns kept by name, with their canonical names.
PARTNER_KEEP = {"order_ref": "order_ref", "line_no": "line_no", "item_name": "product_name", "ship_mode": "ship_mode"}
UNIFIED_COLUMNS = [
    "source",
    "line_ref",
    "order_date",
    "product_type",
    "market",
    "ship_mode",
    "sales",
    "quantity",
    "profit",
    "delivery_delay_days",
    "is_late_delivery",
    "profit_margin_pct",
    "stockout_risk_score",
    "stockout_risk_tier",
    "order_year",
    "order_month",
]


def _normalized_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.normalize_columns(read_partner_lines(spark, partner_lines_path(data_dir)))


def normalize_partner_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner column's position, raw header and normalised name."""
    feed = read_partner_lines(spark, partner_lines_path(data_dir))
    return spark.createDataFrame(roles.header_map(feed), "position int, source_column string, column_name string")


def bind_partner_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which partner column plays each canonical order role."""
    return roles.roles_frame(spark, roles.bind_roles(_normalized_feed(spark, data_dir).schema))


def conformed_partner_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated feed under canonical names; text filled with 'Unknown' and trimmed."""
    feed = _normalized_feed(spark, data_dir)
    bound = roles.bind_roles(feed.schema)
    roles.require_roles(bound)
    deduped = cleaning.drop_duplicate_rows(feed, PARTNER_KEY)
    conformed = roles.conform(deduped, bound, PARTNER_KEEP)
    text = [f.name for f in conformed.schema.fields if isinstance(f.dataType, T.StringType)]
    return cleaning.fill_and_trim(conformed, text).select(*PARTNER_COLUMNS)


def ingest_partner_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the partner feed, replace the conformed table and return it as written."""
    write_table(conformed_partner_lines(spark, data_dir), PARTNER_TABLE)
    return read_table(spark, PARTNER_TABLE, PARTNER_COLUMNS)


def unified_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and partner lines in one fact; medians, means and deviations are taken over the union."""
    own = cleaning.fill_and_trim(cleaning.parse_date_columns(deduped_lines(spark, data_dir)))
    own = own.select(
        F.lit("own").alias("source"),
        F.concat(
            F.col("line_id").cast("string"), F.lit("@"), F.date_format("ingested_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        ).alias("line_ref"),
        "order_date",
        "ship_date",
        "product_type",
        "market",
        "ship_mode",
        F.col("sales").cast("double").alias("sales"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("profit").cast("double").alias("profit"),
    )
    partner = conformed_partner_lines(spark, data_dir).select(
        F.lit("partner").alias("source"),
        F.concat(F.col("order_ref"), F.lit("/"), F.col("line_no").cast("string")).alias("line_ref"),
        *own.columns[2:],
    )
    union = own.unionByName(partner)
    filled = cleaning.impute_medians(union)
    enriched = features.enrich(filled)
    return enriched.select(*UNIFIED_COLUMNS)


def unified_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two-source fact partitioned by order_year and return it as written."""
    write_table(unified_fact(spark, data_dir), UNIFIED_TABLE, ("order_year",))
    return read_table(spark, UNIFIED_TABLE, UNIFIED_COLUMNS)
