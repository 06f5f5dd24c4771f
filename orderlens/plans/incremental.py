"""Monthly upkeep of the order fact: only newly landed lines are read, cleaned and counted.

Three things are kept per source, under the warehouse directory: the clean lines
with their numeric gaps open, the counts of their values (both by month of
landing), and one row per applied month.  Gaps are filled and risk is scored when the fact is
published, since each month may move the medians and means behind them.

The rows per month are written last.  A run that stops earlier leaves them as
they were, and the next one applies the same months again.
"""

from __future__ import annotations

import decimal
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.value_counts import VALUE_COUNTS, statistics_as_of, value_counts
from orderlens.operators import cleaning, features
from orderlens.operators.current_lines import path_exists
from orderlens.plans.flows import raw_lines
from orderlens.plans.star_schema import publish_fact
from orderlens.session import source_tag
from orderlens.sources.order_lines import ORDER_LINE_COLUMNS, source_version
from orderlens.sources.tables import table_location

APPLIED = (
    "batch string, new_rows long, fact_rows long, sales_median double, quantity_median double, profit_median double, total_sales double"
)


def _replace_months(df: DataFrame, location: str, all_of_them: bool) -> None:
    """Write rows by month, in place of the months that they belong to or of everything."""
    writer = df.hint("rebalance", "batch").write.mode("overwrite").partitionBy("batch")
    writer.option("partitionOverwriteMode", "static" if all_of_them else "dynamic").parquet(location)


def _filled_total(profile: dict) -> float | None:
    """The column's sum with its gaps at the median."""
    if not profile["n"]:
        return None
    with decimal.localcontext() as context:
        context.prec = 80
        return float(profile["sum"] + profile["nulls"] * Decimal(profile["median"]))


def run_incremental_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the months landed since the last run, publish the order fact and return one row per month applied so far.

    Each row states the month's new rows, and the rows, medians and total sales
    of everything landed up to its end.  The last month of the run before is
    read again, as it may have been filling still; applying a month twice
    changes nothing.  The fact equals one built anew from all lines.
    """
    lines, version = raw_lines(spark, data_dir), source_version(spark, data_dir)
    store = table_location(spark, f"order_months_{source_tag(data_dir)}")
    applied = f"{store}/applied"
    # One row per month.
    done = spark.read.schema(APPLIED).parquet(applied).orderBy("batch").collect() if path_exists(spark, f"{applied}/_SUCCESS") else []
    since = done.pop().batch if done else None
    if since:
        lines = lines.where(F.col("ingested_at") >= F.lit(f"{since}-01").cast("timestamp_ntz"))
    is_new = F.col("batch") >= F.lit(since or "")

    landed = cleaning.unfilled(cleaning.drop_duplicate_lines(lines)).withColumn("batch", F.date_format("ingested_at", "yyyy-MM"))
    _replace_months(landed, f"{store}/lines", since is None)
    landed = spark.read.schema(landed.schema).parquet(f"{store}/lines")
    _replace_months(value_counts(landed.where(is_new), cleaning.IMPUTED_COLUMNS), f"{store}/value_counts", since is None)
    counts = spark.read.schema(VALUE_COUNTS).parquet(f"{store}/value_counts")

    months = sorted(r.batch for r in counts.where(is_new).select("batch").distinct().collect())
    profiles: dict[str, dict] = {month: {} for month in months}
    for row in statistics_as_of(counts, months).collect():
        profiles[row.batch][row.column] = row.asDict()
    rows = [tuple(r) for r in done]
    for month, profile in profiles.items():
        total = profile["sales"]["n"] + profile["sales"]["nulls"]
        medians = [profile[c]["median"] for c in ("sales", "quantity", "profit")]
        rows.append((month, total - (rows[-1][2] if rows else 0), total, *medians, _filled_total(profile["sales"])))

    latest = profiles[months[-1]] if months else dict.fromkeys(cleaning.IMPUTED_COLUMNS, cleaning.NO_VALUES)
    filled = cleaning.impute_medians(landed.select(*ORDER_LINE_COLUMNS), fills={c: p["median"] for c, p in latest.items()})
    publish_fact(spark, features.enrich(filled, cleaning.risk_moments(latest)), version)
    spark.createDataFrame(rows, APPLIED).coalesce(1).write.mode("overwrite").parquet(applied)
    return spark.read.schema(APPLIED).parquet(applied)
