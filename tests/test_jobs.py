"""Batch entry points: star-schema ETL, CSV export, the report and the dashboard publication."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from orderlens.plans import dashboard, report, star_schema
from orderlens.sources.tables import read_table, table_location


def test_etl_fails_naming_the_missing_path(spark, tmp_path):
    missing = str(tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        star_schema.run_etl_star_schema(spark, missing)


def test_etl_writes_tables_and_is_repeatable(spark, sf0001):
    first = {r.table_name: r.row_count for r in star_schema.run_etl_star_schema(spark, sf0001).collect()}
    second = {r.table_name: r.row_count for r in star_schema.run_etl_star_schema(spark, sf0001).collect()}
    assert first == second
    assert set(first) == {"fact_orders", "dim_product", "dim_region", "dim_date"}
    fact = read_table(spark, "fact_orders")
    assert fact.count() == first["fact_orders"]
    assert "order_year=" in " ".join(p.name for p in Path(table_location(spark, "fact_orders").replace("file:", "")).iterdir())


def test_csv_export_round_trip(spark, sf0001):
    out = star_schema.export_clean_lines(spark, sf0001).first()
    enriched = star_schema.enrich_order_lines(spark, sf0001)
    assert (out.rows_written, out.columns_written) == (enriched.count(), len(enriched.columns))
    back = spark.read.option("header", "true").option("multiLine", "true").csv(table_location(spark, star_schema.CLEAN_EXPORT_TABLE))
    assert back.columns == enriched.columns
    names = sorted(r.product_name for r in back.select("product_name").collect())
    assert names == sorted(r.product_name for r in enriched.select("product_name").collect())


def test_report_document(spark, sf0001):
    doc = report.run_forecast_report(spark, sf0001).first().asDict(recursive=True)
    assert set(doc) == {"kpis", "forecast_series", "model_metrics", "regional_breakdown"}
    assert set(doc["kpis"]["stockout_risk_distribution"]) <= {"Low", "Medium", "High"}
    series = doc["forecast_series"]
    assert [p["period"] for p in series] == sorted(p["period"] for p in series)
    assert sum(p["forecast_sales"] is not None for p in series) == 6
    assert abs(sum(doc["model_metrics"]["random_forest"]["feature_importance"].values()) - 1) < 0.003
    text = "".join(
        p.read_text() for p in Path(table_location(spark, report.REPORT_TABLE).replace("file:", "")).glob("*.json")
    )
    assert '"actual_sales":null' in text.replace(" ", "")
    regions = [r["total_sales"] for r in doc["regional_breakdown"]]
    assert regions == sorted(regions, reverse=True)


def test_dashboard_publishes_six_datasets(spark, sf0001):
    counts = {r.dataset: r.records for r in dashboard.dashboard_refresh(spark, sf0001).collect()}
    assert counts["kpi_cards"] == 5 and len(counts) == 6
    cards = read_table(spark, dashboard.DASHBOARD_TABLE).where("dataset = 'kpi_cards'").orderBy("position").collect()
    assert [json.loads(c.record)["label"] for c in cards][0] == "Total Revenue"
