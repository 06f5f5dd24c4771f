"""The forecast report: KPIs, series, trend and forest scores, and regions in one nested JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators import forecast, kpis, ml
from orderlens.functions.scalars import scalar_columns
from orderlens.plans.modeling import sales_forest
from orderlens.plans.star_schema import published_fact
from orderlens.session import reliable_checkpoint
from orderlens.sources.tables import qualified, read_table, table_location

REPORT_TABLE = "forecast_report"


def build_report(spark: SparkSession, data_dir: str, fact: DataFrame) -> DataFrame:
    """One row whose columns are the report's sections (structs, arrays and maps)."""
    series = reliable_checkpoint(forecast.monthly_series(fact))
    k = kpis.kpi_summary(fact)
    tiers = kpis.risk_tier_distribution(fact).agg(
        F.map_from_entries(F.collect_list(F.struct("stockout_risk_tier", "order_count"))).alias("dist")
    )
    kpi_section = k.select(
        F.struct(*kpis.KPI_COLUMNS, scalar_columns(tiers)["dist"].alias("stockout_risk_distribution")).alias("kpis")
    )
    # Months plus six forecast points: a calendar-sized list.
    series_section = forecast.actuals_and_forecast(series).agg(
        F.sort_array(F.collect_list(F.struct("period", "actual_sales", "forecast_sales"))).alias("forecast_series")
    )
    linear = forecast.trend_metrics(series).select(F.struct("mae", "r2").alias("linear_regression"))
    model, rows = sales_forest(spark, data_dir, fact=fact)
    forest_scores = ml.regression_metrics(ml.predict_holdout(model, rows))
    importances = ml.feature_importance(model, ml.ALL_FEATURES, spark).agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "importance"))).alias("feature_importance")
    )
    forest = forest_scores.select(
        F.struct("mae", "rmse", "r2", scalar_columns(importances)["feature_importance"].alias("feature_importance")).alias(
            "random_forest"
        )
    )
    metrics = linear.select(
        F.struct("linear_regression", scalar_columns(forest)["random_forest"].alias("random_forest")).alias("model_metrics")
    )
    regions = kpis.regional_breakdown(fact)
    ranked = regions.withColumn(
        "_pos", F.row_number().over(Window.orderBy(F.col("total_sales").desc(), F.col("region")))
    )  # at most 15 rows
    region_section = ranked.agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("_pos", *regions.columns))),
            lambda r: F.struct(*[r[c].alias(c) for c in regions.columns]),
        ).alias("regional_breakdown")
    )
    # Each section is one row and one column; place them side by side in one row.
    sections = [kpi_section, series_section, metrics, region_section]
    return spark.range(1).select(*[scalar_columns(s)[s.columns[0]].alias(s.columns[0]) for s in sections])


def run_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from the stored order fact, replace the JSON report table (explicit nulls kept) and return it as written."""
    report = build_report(spark, data_dir, published_fact(spark, data_dir)).coalesce(1)
    (
        report.write.format("json")
        .option("ignoreNullFields", "false")
        .mode("overwrite")
        .option("path", table_location(spark, REPORT_TABLE))
        .saveAsTable(qualified(spark, REPORT_TABLE))
    )
    return read_table(spark, REPORT_TABLE)
