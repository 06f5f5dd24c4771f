"""The shared chain from landed order lines to fact rows.

Each step is lazy except the median fill values, which are computed with a few
small distributed aggregates before the clean lines are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning, features, star
from orderlens.session import prepare
from orderlens.sources.order_lines import order_lines_path, read_order_lines


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines of a data folder, with the missing-value rule applied."""
    prepare(spark)
    return read_order_lines(spark, order_lines_path(data_dir))


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with exact copies removed."""
    return cleaning.drop_duplicate_lines(raw_lines(spark, data_dir))


def _dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with parsed times and without copies.

    Spark moves later filters on calendar parts below a projection and would then
    parse a line's times again for each of them.  It does not move them below the
    removal of copies, so times parsed before it are parsed once.
    """
    return cleaning.drop_duplicate_lines(cleaning.parse_date_columns(raw_lines(spark, data_dir)))


def _cleaned(spark: SparkSession, data_dir: str) -> cleaning.CleanLines:
    return cleaning.clean_with_stats(_dated_lines(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis-ready lines: copies removed, times parsed, gaps filled, text trimmed."""
    return _cleaned(spark, data_dir).lines


def unfilled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines whose numeric gaps stay open, for jobs that read no filled number; no median is computed."""
    return cleaning.unfilled(_dated_lines(spark, data_dir))


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with all per-line features."""
    cleaned = _cleaned(spark, data_dir)
    return features.enrich(cleaned.lines, cleaned.risk_stats)


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact rows built from a data folder's landed lines."""
    return star.fact_orders(enriched_lines(spark, data_dir))
