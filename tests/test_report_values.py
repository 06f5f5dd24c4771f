"""Reports against values worked out by hand, with missing values, ties and periods without orders."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import analytics, dashboard, kpis
from tests.test_reports import fact


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def month(year, number, **values):
    return {"order_date": dt.datetime(year, number, 5), **values}


@pytest.fixture(scope="module")
def shipments(spark):
    """Three ground lines (delays 4, unknown and 1; one late), an early air line without sales, a sea line on its way."""
    return fact(
        spark,
        [
            {"delivery_delay_days": 4, "is_late_delivery": 1},
            {"delivery_delay_days": None},
            {"delivery_delay_days": 1},
            {"ship_mode": "Air", "delivery_delay_days": -1, "sales": None},
            {"ship_mode": "Sea", "delivery_delay_days": None, "sales": 5.0, "market": "South"},
        ],
    )


def test_quarters_compare_with_the_last_one_that_has_orders(spark):
    rows = [
        month(2023, 2, sales=100.0),
        month(2023, 3, sales=20.0, quantity=2.0, profit_margin_pct=None),
        month(2023, 8, sales=0.0),
        month(2023, 11, sales=30.0),
        {"order_date": None, "sales": 999.0},
    ]
    assert rows_of(analytics.quarterly_sales_variance(fact(spark, rows))) == [
        (2023, 1, 120.0, 3.0, 10.0, None, None),
        (2023, 3, 0.0, 1.0, 10.0, -120.0, -100.0),
        (2023, 4, 30.0, 1.0, 10.0, 30.0, None),
    ]


def test_shipping_modes(shipments):
    assert rows_of(analytics.shipping_mode_performance(shipments)) == [
        ("Ground", 3, 2.5, 1, 33.3, 300.0),
        ("Air", 1, -1.0, 0, 0.0, None),
        ("Sea", 1, None, 0, 0.0, 5.0),
    ]


def test_late_rate_by_market_and_mode(shipments):
    assert rows_of(analytics.late_rate_by_market_and_mode(shipments)) == [
        ("North", "Air", 1, -1.0, 0, 0.0, None),
        ("North", "Ground", 3, 2.5, 1, 33.3, 300.0),
        ("South", "Sea", 1, None, 0, 0.0, 5.0),
    ]


def test_delay_histogram_shares_known_delays_only(shipments):
    assert rows_of(analytics.delay_histogram_by_mode(shipments)) == [
        ("Air", -1, 1, 100.0),
        ("Ground", 1, 1, 50.0),
        ("Ground", 4, 1, 50.0),
    ]


def test_late_rate_per_month(spark):
    rows = [
        month(2024, 1, delivery_delay_days=4, is_late_delivery=1),
        month(2024, 1, delivery_delay_days=1),
        month(2024, 1, delivery_delay_days=None),
        month(2024, 3, delivery_delay_days=None),
        {"order_date": None, "is_late_delivery": 1},
    ]
    assert rows_of(analytics.monthly_late_rate_trend(fact(spark, rows))) == [(2024, 1, 3, 2.5, 1, 33.3), (2024, 3, 1, None, 0, 0.0)]


def test_growth_over_the_same_month_a_year_before(spark):
    sales = {(2023, 1): 100.0, (2023, 2): 0.0, (2024, 1): 150.0, (2024, 2): 10.0, (2024, 3): 7.0}
    rows = [month(*when, sales=value) for when, value in sales.items()]
    assert rows_of(analytics.yoy_monthly_growth(fact(spark, rows))) == [
        (2023, 1, 100.0, None, None),
        (2023, 2, 0.0, None, None),
        (2024, 1, 150.0, 100.0, 50.0),
        (2024, 2, 10.0, 0.0, None),
        (2024, 3, 7.0, None, None),
    ]


def test_category_shares_of_a_month(spark):
    rows = [month(2024, 1, sales=30.0), month(2024, 1, sales=10.0, quantity=2.0, product_type="Toys"), month(2024, 2, sales=0.0)]
    assert rows_of(analytics.monthly_sales_by_category(fact(spark, rows))) == [
        ("2024-01", "Tools", 30.0, 1.0, 75.0),
        ("2024-01", "Toys", 10.0, 2.0, 25.0),
        ("2024-02", "Tools", 0.0, 1.0, None),
    ]


def test_risk_by_market_and_product(spark):
    rows = [
        {"stockout_risk_tier": "High", "stockout_risk_score": 2.0},
        {"stockout_risk_tier": "Low", "stockout_risk_score": -1.0, "sales": 50.0},
        {"stockout_risk_tier": "High", "stockout_risk_score": 1.0, "market": "South", "product_name": "Axe"},
        {"stockout_risk_tier": None, "stockout_risk_score": None, "market": "East", "product_name": "Bit"},
    ]
    lines = fact(spark, rows)
    assert rows_of(analytics.stockout_risk_by_product(lines)) == [
        ("Axe", "Tools", 1, 100.0, 1.0, 1, 100.0),
        ("Saw", "Tools", 2, 150.0, 0.5, 1, 50.0),
        ("Bit", "Tools", 1, 100.0, None, 0, 0.0),
    ]
    assert [r[:5] for r in rows_of(analytics.stockout_risk_by_market(lines))] == [
        ("South", 1, 100.0, 1.0, 1), ("North", 2, 150.0, 0.5, 1), ("East", 1, 100.0, None, 0)
    ]
    assert rows_of(kpis.risk_tier_distribution(lines)) == [("High", 2), ("Low", 1)]


def test_chart_lines_meet_at_the_last_actual_month(spark):
    months = [("2024-01", 5.0, None), ("2024-02", 6.0, None), ("2024-03", None, 7.0)]
    series = spark.createDataFrame(months, "period string, actual_sales double, forecast_sales double")
    assert rows_of(dashboard.forecast_chart_series(series)) == [
        ("2024-01", 5.0, True, False),
        ("2024-02", 6.0, True, True),
        ("2024-03", 7.0, False, True),
    ]
