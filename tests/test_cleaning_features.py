"""Cleaning and features on a small dirty order file with hand-checked results."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import analytics, cleaning, features, star
from orderlens.plans import flows
from tests.conftest import line, write_lines


@pytest.fixture(scope="module")
def dirty_dir(spark, tmp_path_factory):
    """Seven made-up orders, one delivered twice, with padding, blanks, a junk date and missing numbers."""
    folder = tmp_path_factory.mktemp("dirty")
    rows = [
        line(1, "2023-12-31 23:00:00", "2024-01-04 01:00:00", sales=100.0, quantity=1, profit=10.0),
        line(1, "2023-12-31 23:00:00", "2024-01-04 01:00:00", sales=100.0, quantity=1, profit=10.0),
        line(2, "2024-01-01 00:00:00", "2024-01-05 00:00:00", product_type=" Tools ", sales=200.0, quantity=2, profit=-20.0),
        line(3, "2024-01-15 12:00:00", "2024-01-15 11:00:00", product_type="Toys", product_name="Kite", market="Perú",
             ship_mode="Air", sales=0.0, quantity=4, profit=5.0),
        line(4, "2/29/2024 8:00", "3/10/2024 8:00", product_type="Toys", product_name="Kite", market="",
             ship_mode="Air", sales=None, quantity=0, profit=30.0),
        line(5, "junk", "2024-03-02 00:00:00", product_type="Toys", product_name="Ball", ship_mode="Air",
             sales=400.0, quantity=None, profit=40.0),
        line(6, "3/3/2024", "2024-03-04 00:00:00", product_name="Drill", market="South", sales=500.0, quantity=5,
             profit=100.0),
        line(7, "2024-03-20 00:00:00", "2024-03-20 00:00:00", product_type="Toys", product_name="Ball",
             market="South", ship_mode="Air", sales=300.0, quantity=3, profit=0.0),
    ]
    return write_lines(spark, rows, folder)


@pytest.fixture(scope="module")
def enriched(spark, dirty_dir):
    return {r.line_id: r for r in flows.enriched_lines(spark, dirty_dir).collect()}


def test_cleaning_steps(spark, dirty_dir, enriched):
    assert flows.raw_lines(spark, dirty_dir).count() == 8
    assert len(enriched) == 7
    assert enriched[2].product_type == "Tools"
    assert enriched[4].market == "Unknown"
    assert enriched[4].sales == 250.0
    assert enriched[5].quantity == 2.5
    assert enriched[5].order_date is None
    assert enriched[4].order_date == dt.datetime(2024, 2, 29, 8, 0)


def test_features_match_hand_checked_table(enriched):
    expected = {
        # line: (week, weekday, delay, late, revenue per unit, margin %, score, tier)
        1: (52, 6, 3, 0, 100.0, 10.0, 0.0, "Medium"),
        2: (1, 0, 4, 1, 100.0, -10.0, 0.0, "Medium"),
        3: (3, 0, -1, 0, 0.0, None, 2.342, "High"),
        4: (9, 3, 10, 1, None, 12.0, -1.464, "Low"),
        5: (None, None, None, 0, 160.0, 10.0, -0.878, "Low"),
        6: (9, 6, 1, 0, 100.0, 20.0, 0.0, "Medium"),
        7: (12, 2, 0, 0, 100.0, 0.0, 0.0, "Medium"),
    }
    for lid, (week, wd, delay, late, rpu, margin, score, tier) in expected.items():
        r = enriched[lid]
        assert (r.order_week, r.order_dayofweek, r.delivery_delay_days, r.is_late_delivery) == (week, wd, delay, late), lid
        assert r.revenue_per_unit == rpu, lid
        assert (r.profit_margin_pct is None and margin is None) or r.profit_margin_pct == pytest.approx(margin), lid
        assert (r.stockout_risk_score, r.stockout_risk_tier) == (score, tier), lid
    assert enriched[1].order_year == 2023


def test_dimensions(spark, dirty_dir):
    clean = flows.clean_lines(spark, dirty_dir)
    assert [tuple(r) for r in star.dim_product(clean).orderBy("product_id").collect()] == [(0, "Tools"), (1, "Toys")]
    assert [r.market for r in star.dim_region(clean).orderBy("region_id").collect()] == ["North", "Perú", "South", "Unknown"]
    dates = star.dim_date(clean).orderBy("date").collect()
    assert len(dates) == 6 and dates[0].day_of_week == "Sunday"


def test_padding_and_case_variants_survive_dedup(spark, tmp_path):
    rows = [line(1, "1/1/2024", product_type="Toys"), line(1, "1/1/2024", product_type="Toys ")]
    rows[1]["ingested_at"] = rows[0]["ingested_at"] + dt.timedelta(hours=1)
    folder = write_lines(spark, rows, tmp_path)
    clean = flows.clean_lines(spark, folder)
    assert sorted(r.product_type for r in clean.collect()) == ["Toys", "Toys"]


def test_cleaning_audit_counts(spark, dirty_dir):
    raw = flows.raw_lines(spark, dirty_dir)
    audit = {(r.metric, r.column): r.value for r in cleaning.cleaning_audit(raw, cleaning.drop_duplicate_lines(raw)).collect()}
    assert audit[("rows_loaded", None)] == 8
    assert audit[("duplicates_removed", None)] == 1
    assert audit[("rows_kept", None)] == 7
    assert audit[("nulls_filled", "sales")] == 1
    assert audit[("median", "sales")] == 250.0
    assert audit[("median", "quantity")] == 2.5


def test_features_are_partitioning_independent(spark, dirty_dir):
    a = flows.enriched_lines(spark, dirty_dir)
    b = features.enrich(cleaning.clean_lines(cleaning.drop_duplicate_lines(flows.raw_lines(spark, dirty_dir).repartition(5))))
    cols = ["line_id", "stockout_risk_score", "delivery_delay_days", "profit_margin_pct"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))


def test_seasonality_index_averages_100(spark, dirty_dir):
    idx = [r.seasonality_index for r in analytics.seasonality_index(flows.fact_rows(spark, dirty_dir)).collect()]
    assert len(idx) == 4
    assert abs(sum(idx) / len(idx) - 100.0) < 0.1


def test_audit_takes_ids_of_any_size(spark, tmp_path):
    folder = write_lines(spark, [line(10**18 + i, "1/2/2023 10:00", order_id=9 * 10**18, ingested_at=dt.datetime(2024, 6, 1)) for i in range(12)], tmp_path)
    raw = flows.raw_lines(spark, folder)
    audit = {(r.metric, r.column): r.value for r in cleaning.cleaning_audit(raw, cleaning.drop_duplicate_lines(raw)).collect()}
    assert audit["median", "order_id"] == 9e18
    assert audit["rows_kept", None] == 12


def test_seasonality_of_a_category_without_sales(spark, tmp_path):
    rows = [line(i, f"{m}/2/2023 10:00", sales=0.0, product_type="Free") for i, m in enumerate((1, 1, 2))]
    fact = flows.fact_rows(spark, write_lines(spark, rows, tmp_path))
    for index in (analytics.seasonality_index(fact), analytics.category_seasonality_index(fact)):
        assert [(r.month, r.seasonality_index, r.demand_tier) for r in index.collect()] == [(1, None, "Normal"), (2, None, "Normal")]


def test_impossible_seconds_and_short_iso_hours_are_not_times(spark):
    texts = ["1/2/2023 23:59:60", "2023-01-05 8:00:00", "2023-01-05 08:00:60", "2023-01-05", "2023-01-05 08:00:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.t is not None for r in cleaning.parse_date_columns(df, ["t"]).collect()] == [False, False, False, False, True]
    assert [r.t is not None for r in cleaning.parse_date_columns(df, ["t"], iso_days=True).collect()] == [False, False, False, True, True]
