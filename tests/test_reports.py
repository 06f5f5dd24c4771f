"""Planning reports on fact rows built for each boundary."""

from __future__ import annotations

import datetime as dt

from orderlens.operators import analytics, dashboard, kpis
from orderlens.operators.star import FACT_COLUMNS

FACT_SCHEMA = (
    "line_id long, ingested_at timestamp_ntz, order_date timestamp_ntz, product_type string, product_name string, "
    "market string, ship_mode string, sales double, quantity double, profit double, delivery_delay_days int, "
    "is_late_delivery int, revenue_per_unit double, profit_margin_pct double, stockout_risk_score double, "
    "stockout_risk_tier string, order_year int, order_month int, order_quarter int, order_week int"
)


def fact(spark, rows):
    """Fact rows from dicts; unspecified fields take neutral defaults."""
    out = []
    for i, r in enumerate(rows):
        ts = r.get("order_date", dt.datetime(2024, 1, 15))
        d = {
            "line_id": i,
            "ingested_at": dt.datetime(2024, 6, 1),
            "order_date": ts,
            "product_type": "Tools",
            "product_name": "Saw",
            "market": "North",
            "ship_mode": "Ground",
            "sales": 100.0,
            "quantity": 1.0,
            "profit": 10.0,
            "delivery_delay_days": 1,
            "is_late_delivery": 0,
            "revenue_per_unit": None,
            "profit_margin_pct": 10.0,
            "stockout_risk_score": 0.0,
            "stockout_risk_tier": "Medium",
            "order_year": ts.year if ts else None,
            "order_month": ts.month if ts else None,
            "order_quarter": (ts.month - 1) // 3 + 1 if ts else None,
            "order_week": ts.isocalendar()[1] if ts else None,
        }
        d.update(r)
        out.append(tuple(d[c] for c in FACT_COLUMNS))
    return spark.createDataFrame(out, FACT_SCHEMA)


def test_supply_demand_classes(spark):
    # (mean delay, mean risk, expected class); a mean delay of d.dd comes from 100 whole-day rows.
    cells = [(3.0, 0.5, "STABLE"), (5.0, 0.6, "WARNING"), (6.0, 0.5, "WARNING"), (5.01, 0.501, "CRITICAL"),
             (None, 0.4, "STABLE"), (None, 0.7, "WARNING")]
    rows = []
    for i, (delay, risk, _) in enumerate(cells):
        base = {"product_type": f"C{i}", "stockout_risk_score": risk}
        if delay is None:
            rows.append({**base, "delivery_delay_days": None})
            continue
        hundredths = round(delay * 100)
        rows += [{**base, "delivery_delay_days": hundredths // 100}] * (100 - hundredths % 100)
        rows += [{**base, "delivery_delay_days": hundredths // 100 + 1}] * (hundredths % 100)
    got = {r.category: r.supply_demand_status for r in analytics.supply_demand_gap(fact(spark, rows)).collect()}
    for i, (_, _, status) in enumerate(cells):
        assert got[f"C{i}"].startswith(status), (i, got[f"C{i}"])
    assert got["C3"] == "CRITICAL — Intervene Now"


def test_seasonality_tiers_at_exact_edges(spark):
    # Means 115, 85 and 100 have a baseline of 100: ratios exactly 1.15 and 0.85 are Normal.
    rows = [
        {"order_date": dt.datetime(2024, 1, 5), "sales": 115.0},
        {"order_date": dt.datetime(2024, 2, 5), "sales": 85.0},
        {"order_date": dt.datetime(2024, 3, 5), "sales": 100.0},
    ]
    out = analytics.seasonality_index(fact(spark, rows)).collect()
    assert [(r.month, r.seasonality_index, r.demand_tier) for r in out] == [
        (1, 115.0, "Normal"), (2, 85.0, "Normal"), (3, 100.0, "Normal")
    ]
    prof = dashboard.seasonality_profile(analytics.seasonality_index(fact(spark, rows))).collect()
    assert [(r.month_name, r.buffer_pct, r.demand_tier) for r in prof] == [("Jan", 15.0, "Normal"), ("Feb", -15.0, "Normal"), ("Mar", 0.0, "Normal")]


def test_variance_skips_empty_months_and_zero_base(spark):
    rows = [
        {"order_date": dt.datetime(2023, 12, 5), "sales": 0.0},
        {"order_date": dt.datetime(2024, 1, 5), "sales": 50.0},
        {"order_date": dt.datetime(2024, 3, 5), "sales": 75.0},
        {"order_date": None, "sales": 999.0},
    ]
    out = analytics.monthly_sales_variance(fact(spark, rows)).collect()
    assert [(r.order_year, r.order_month) for r in out] == [(2023, 12), (2024, 1), (2024, 3)]
    assert [r.mom_sales_variance for r in out] == [None, 50.0, 25.0]
    assert [r.mom_growth_pct for r in out] == [None, None, 50.0]


def test_top_products_ties_and_share(spark):
    rows = [{"product_name": f"P{i:02d}", "sales": 10.0} for i in range(11)]
    out = analytics.top_products_by_revenue(fact(spark, rows)).collect()
    assert [r.product for r in out] == [f"P{i:02d}" for i in range(10)]
    assert {r.revenue_share_pct for r in out} == {9.09}


def test_top_products_per_category_and_pareto(spark):
    rows = [{"product_type": "A", "product_name": f"P{i}", "sales": float(i)} for i in range(1, 13)]
    rows += [{"product_type": "B", "product_name": "Q", "sales": 5.0}]
    per = analytics.top_products_per_category(fact(spark, rows)).collect()
    a = [r for r in per if r.category == "A"]
    assert [r.product for r in a] == [f"P{i}" for i in range(12, 2, -1)]
    assert [r.rank for r in a] == list(range(1, 11))
    assert [r.category_share_pct for r in per if r.category == "B"] == [100.0]
    pareto = analytics.revenue_pareto_curve(fact(spark, rows)).collect()
    assert [r.rank for r in pareto] == list(range(1, 14))
    assert pareto[-1].cumulative_share_pct == 100.0
    assert pareto[0].product == "P12"


def test_region_and_mode_reports_keep_unknown_and_sort(spark):
    rows = [
        {"market": "North", "is_late_delivery": 1, "delivery_delay_days": 5},
        {"market": "North", "is_late_delivery": 0, "delivery_delay_days": None},
        {"market": "Unknown", "is_late_delivery": 0, "sales": None},
    ]
    out = analytics.delivery_delay_by_region(fact(spark, rows)).collect()
    assert [r.region for r in out] == ["North", "Unknown"]
    assert out[0].late_delivery_rate_pct == 50.0 and out[0].avg_delay_days == 5.0
    assert out[1].revenue_at_risk is None
    breakdown = {r.region: r for r in kpis.regional_breakdown(fact(spark, rows)).collect()}
    assert breakdown["Unknown"].total_sales == 0.0 and breakdown["Unknown"].order_count == 0


def test_high_risk_share_counts_rows_without_tier(spark):
    rows = [
        {"stockout_risk_tier": "High", "stockout_risk_score": 1.0},
        {"stockout_risk_tier": None, "stockout_risk_score": None},
        {"product_type": "B", "stockout_risk_tier": None, "stockout_risk_score": None},
    ]
    out = {r.category: r for r in analytics.stockout_risk_by_category(fact(spark, rows)).collect()}
    assert out["Tools"].high_risk_pct == 50.0 and out["Tools"].avg_stockout_risk == 1.0
    assert out["B"].high_risk_orders == 0 and out["B"].avg_stockout_risk is None
    ranking = dashboard.category_risk_ranking(analytics.stockout_risk_by_category(fact(spark, rows))).collect()
    assert [(r.rank, r.category) for r in ranking] == [(1, "Tools"), (2, "B")]


def test_kpi_cards_display(spark):
    k = spark.createDataFrame(
        [(4290000.0, 89400.0, 0.0, 178312, 0.0, 28.4, 11.2)],
        "total_revenue double, avg_monthly_revenue double, total_profit double, total_units_sold long, "
        "avg_delivery_delay_days double, late_delivery_rate_pct double, avg_profit_margin_pct double",
    )
    out = [tuple(r) for r in dashboard.kpi_cards(k).collect()]
    assert out == [
        ("Total Revenue", 4290000.0, "$4.29M"),
        ("Avg Monthly Revenue", 89400.0, "$89.4K"),
        ("Units Sold", 178312.0, "178,312"),
        ("Late Delivery Rate", 28.4, "28.4%"),
        ("Avg Profit Margin", 11.2, "11.2%"),
    ]


def test_quadrants_and_target(spark):
    rows = [
        {"product_type": "A", "sales": 1000.0, "delivery_delay_days": 8, "stockout_risk_score": 0.6, "is_late_delivery": 1},
        {"product_type": "B", "sales": 10.0, "delivery_delay_days": 1, "stockout_risk_score": -0.5},
        {"product_type": "C", "sales": 500.0, "delivery_delay_days": None, "stockout_risk_score": 0.5},
    ]
    q = {r.category: r for r in dashboard.revenue_delay_quadrants(fact(spark, rows)).collect()}
    assert (q["A"].risk, q["B"].risk, q["C"].risk) == ("High", "Low", "Medium")
    assert q["A"].is_priority and not q["B"].is_priority and q["C"].high_delay is False
    t = dashboard.late_rate_vs_target(fact(spark, rows)).collect()
    assert (t[0].late_pct, t[0].gap_to_target_pct, t[0].meets_target) == (33.3, 23.3, False)
