"""Dashboard datasets and the job that publishes them together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators import analytics, dashboard, forecast, kpis
from orderlens.plans.flows import fact_rows
from orderlens.plans.star_schema import published_fact
from orderlens.sources.tables import read_table, write_table

DASHBOARD_TABLE = "dashboard_datasets"


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five dashboard cards with a value and display text."""
    return dashboard.kpi_cards(kpis.kpi_summary(fact_rows(spark, data_dir)))


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart line of actuals then forecast, flagged for the two line styles."""
    series = forecast.monthly_series(fact_rows(spark, data_dir))
    return dashboard.forecast_chart_series(forecast.actuals_and_forecast(series))


def category_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by mean stock-out risk for the risk bar chart."""
    return dashboard.category_risk_ranking(analytics.stockout_risk_by_category(fact_rows(spark, data_dir)))


def late_rate_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets ranked by late rate against a 10% target, with revenue and gap."""
    return dashboard.late_rate_vs_target(fact_rows(spark, data_dir))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month names, seasonality index, supply buffer and tier for the chart."""
    return dashboard.seasonality_profile(analytics.seasonality_index(fact_rows(spark, data_dir)))


def revenue_delay_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue against mean delay, split at the averages, with priorities flagged."""
    return dashboard.revenue_delay_quadrants(fact_rows(spark, data_dir))


def dashboard_datasets(fact: DataFrame) -> dict[str, DataFrame]:
    """The six chart datasets, each already in display order."""
    series = forecast.monthly_series(fact)
    return {
        "kpi_cards": dashboard.kpi_cards(kpis.kpi_summary(fact)),
        "forecast_chart_series": dashboard.forecast_chart_series(forecast.actuals_and_forecast(series)),
        "category_risk_ranking": dashboard.category_risk_ranking(analytics.stockout_risk_by_category(fact)),
        "late_rate_vs_target": dashboard.late_rate_vs_target(fact),
        "seasonality_profile": dashboard.seasonality_profile(analytics.seasonality_index(fact)),
        "revenue_delay_quadrants": dashboard.revenue_delay_quadrants(fact),
    }


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all six datasets from the stored order fact and publish them in one table write, so the dashboard never mixes refreshes.

    Each record is stored as JSON with its dataset name and display position.
    Returns one row per dataset with the number of records published.
    """
    _publish(spark, published_fact(spark, data_dir))
    return (
        read_table(spark, DASHBOARD_TABLE)
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("dataset")
    )


def _publish(spark: SparkSession, fact: DataFrame) -> None:
    parts = []
    for name, df in dashboard_datasets(fact).items():
        cols = df.columns
        # Datasets have one row per card, month, market or category: small windows.
        if name == "kpi_cards":
            pos = F.array_position(F.array(*[F.lit(label) for label, _, _ in dashboard.CARDS]), F.col("label"))
        else:
            pos = F.row_number().over(Window.orderBy(*cols))
        parts.append(
            df.select(F.lit(name).alias("dataset"), pos.cast("long").alias("position"), F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("record"))
        )
    published = parts[0]
    for p in parts[1:]:
        published = published.unionByName(p)
    write_table(published, DASHBOARD_TABLE, ("dataset",))
