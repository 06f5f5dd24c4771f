"""Deliveries, stock, weekly demand, revisions and the quarantine, on small made-up tables and against brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderlens.operators import deliveries, quarantine, replenishment, revisions
from orderlens.operators.cleaning import parse_date_columns
from orderlens.plans import supply
from orderlens.sources.order_lines import ORDER_LINE_SCHEMA
from orderlens.sources.tables import read_table
from tests.conftest import line

DAY = dt.timedelta(days=1)
LINES = "line_id long, product_id long, order_date timestamp_ntz, ingested_at timestamp_ntz, quantity double, sales double"
STOCK = "warehouse_id long, product_id long, stock_day date, on_hand int"


def landed(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in ORDER_LINE_SCHEMA.fields) for r in rows], ORDER_LINE_SCHEMA)


def test_problems_of_landed_lines(spark):
    landing = dt.datetime(2024, 6, 1)
    rows = [
        line(1, "5/1/2024 9:00", "5/3/2024 9:00", ingested_at=landing),
        line(2, "junk", "junk", ingested_at=landing),
        line(3, "5/2/2024 9:00", "5/1/2024 9:00", ingested_at=landing, product_id=9),
        line(4, "7/1/2024 9:00", None, ingested_at=landing, sales=None, quantity=None, profit=None),
        line(5, None, None, ingested_at=landing),
    ]
    products = spark.createDataFrame([(1,), (1,)], "product_id long")
    checked = quarantine.with_problems(landed(spark, rows), products)
    assert checked.columns == [*ORDER_LINE_SCHEMA.names, "problems"]
    assert {r.line_id: r.problems for r in checked.collect()} == {
        1: [],
        2: ["no_order_date", "unreadable_ship_date"],
        3: ["shipped_before_order", "unknown_product"],
        4: ["ordered_after_landing"],
        5: ["no_order_date"],
    }


def test_quarantine_and_accepted_lines_hold_every_line_once(spark, sf0001):
    problems = supply.quarantine_order_lines(spark, sf0001)
    bad, good = read_table(spark, supply.QUARANTINE_TABLE), read_table(spark, supply.ACCEPTED_TABLE)
    lines = supply.deduped_lines(spark, sf0001)
    assert problems.select("line_id", "ingested_at").distinct().count() == bad.count() > 0
    assert good.columns == lines.columns
    both = bad.select(*lines.columns).union(good)
    assert both.count() == lines.count() and both.exceptAll(lines).isEmpty()


def test_revisions_follow_corrections_between_months(spark):
    def version(line_id, order_date, landed_at, sales):
        return line(line_id, order_date, ingested_at=landed_at, sales=sales)

    rows = [
        version(1, "1/5/2024", dt.datetime(2024, 1, 6), 10.0),
        version(1, "1/5/2024", dt.datetime(2024, 1, 7), 11.0),  # corrected within the month
        version(2, "1/9/2024", dt.datetime(2024, 1, 9), None),
        version(1, "2/5/2024", dt.datetime(2024, 2, 10), 12.0),  # moves to February
        version(3, "1/31/2024", dt.datetime(2024, 3, 1), 5.0),
        version(2, "junk", dt.datetime(2024, 4, 1), 7.0),  # leaves January without a new month
        version(4, "1/30/2024", dt.datetime(2024, 5, 1), 1.0),
    ]
    got = revisions.sales_revision_history(parse_date_columns(landed(spark, rows), ["order_date"]))
    assert [tuple(r) for r in got.collect()] == [
        ("2024-01", "2024-01", 2, 11.0),
        ("2024-01", "2024-03", 2, 5.0),
        ("2024-01", "2024-05", 2, 6.0),
        ("2024-02", "2024-02", 1, 12.0),
    ]


def test_promised_delay_counts_calendar_days(spark):
    lines = spark.createDataFrame([(i,) for i in range(1, 6)], "line_id long")
    promised = dt.date(2024, 3, 10)
    records = [
        (1, promised, dt.datetime(2024, 3, 10, 23, 59)), (1, promised, dt.datetime(2024, 3, 10, 23, 59)),
        (2, promised, dt.datetime(2024, 3, 11, 0, 1)), (3, promised, dt.datetime(2024, 3, 8)), (4, promised, None),
        (99, promised, None),
    ]
    records = spark.createDataFrame(records, "line_id long, promised_date date, delivered_at timestamp_ntz")
    got = {r.line_id: (r.promise_delay_days, r.is_late_delivery) for r in deliveries.with_promised_delay(lines, records).collect()}
    assert got == {1: (0, 0), 2: (1, 1), 3: (-2, 0), 4: (None, 0), 5: (None, 0)}


def test_late_probabilities_beat_the_share_of_late_lines(spark, sf001):
    observed = Observation()  # a session that has observed a job must still be able to predict
    spark.range(3).observe(observed, F.count("*").alias("n")).collect()
    assert observed.get == {"n": 3}
    scored = supply.late_delivery_predictions(spark, sf001).toPandas()
    lines = supply.promised_date_delay(spark, sf001).where("promise_delay_days is not null").toPandas()
    train = lines[~lines.line_id.isin(scored.line_id)]
    late, chance = scored.is_late_delivery.to_numpy(), scored.late_probability.to_numpy()
    assert 0.15 < len(scored) / len(lines) < 0.25 and chance.min() >= 0 and chance.max() <= 1
    assert np.mean((chance - late) ** 2) < np.mean((train.is_late_delivery.mean() - late) ** 2)


def test_weekly_demand_matches_a_fitted_line(spark):
    monday = dt.datetime(2024, 1, 1)
    units = {1: {0: 4.0, 1: 6.0, 3: 9.0}, 2: {4: 3.0}, 3: {0: 8.0, 4: None}}
    rows, i = [], 0
    for product, weeks in units.items():
        for week, quantity in weeks.items():
            i += 1
            at = monday + 7 * week * DAY + 6 * DAY
            rows.append((i, product, at, at + DAY, quantity, 2.5))
    rows.append((90, 1, monday + 900 * DAY, monday, 5.0, 1.0))  # ordered after it landed
    rows.append((91, 1, None, monday, 5.0, 1.0))
    got = defaultdict(dict)
    for r in replenishment.weekly_demand(spark.createDataFrame(rows, LINES)).collect():
        got[r.product_id, r.type][(r.week_start - monday.date()).days // 7] = r.units
    for product, weeks in units.items():
        assert got[product, "actual"] == {w: q or 0.0 for w, q in weeks.items()}
        x = np.arange(min(weeks), 5)
        y = [weeks.get(w) or 0.0 for w in x]
        slope, start = np.polyfit(x, y, 1) if len(x) > 1 else (0.0, y[0])
        ahead = got[product, "forecast"]
        assert sorted(ahead) == list(range(5, 11))
        np.testing.assert_allclose([ahead[w] for w in sorted(ahead)], [start + slope * w for w in range(5, 11)], atol=1e-9)


def test_replenishment_shortfall_and_run_out_week(spark):
    day, weeks = dt.date(2024, 1, 1), [dt.date(2024, 2, 5) + 7 * i * DAY for i in range(3)]
    products = spark.createDataFrame([(1, True), (2, True), (3, False), (4, None), (5, True)], "product_id long, is_active boolean")
    stock = [(1, 1, day, 9), (1, 1, day + DAY, 4), (1, 1, day + DAY, 4), (1, 1, day + 2 * DAY, None), (2, 1, day, 3), (1, 5, day, None)]
    demand = [(1, weeks[0], 5.0), (1, weeks[1], -3.0), (1, weeks[2], 2.5), (5, weeks[0], 0.0), (5, weeks[1], 1.0), (3, weeks[0], 9.0)]
    demand = spark.createDataFrame([(p, w, "forecast", u) for p, w, u in demand], "product_id long, week_start date, type string, units double")
    got = replenishment.replenishment(products, spark.createDataFrame(stock, STOCK), demand)
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 7, 7.5, 0.5, weeks[2]), (2, None, 0.0, 0.0, None), (5, None, 1.0, 1.0, weeks[1])
    ]


def test_stockouts_by_tier_match_brute_force(spark):
    rng, start = np.random.default_rng(5), dt.date(2024, 1, 1)
    stock = [
        (int(w), int(p), start + int(d) * DAY, None if rng.random() < 0.1 else int(rng.integers(-1, 9)))
        for w in range(2) for p in range(4) for d in rng.choice(400, 12, replace=False)
    ]
    orders = [
        (int(rng.integers(0, 5)), dt.datetime(2024, 1, 1, 13) + int(rng.integers(0, 450)) * DAY, ["Low", "High", None][int(rng.integers(0, 3))])
        for _ in range(300)
    ]

    def on_hand(warehouse, product, day):
        known = [(d, n) for w, p, d, n in stock if (w, p) == (warehouse, product) and n is not None and d <= day]
        return max(known)[1] if known else None

    expected = defaultdict(lambda: [0, 0])
    for product, at, tier in orders:
        day = at.date()
        if tier and any(on_hand(w, product, day) is not None for w in range(2)):
            left = (on_hand(w, product, day + i * DAY) for w in range(2) for i in range(31))
            expected[tier][0] += 1
            expected[tier][1] += any(n is not None and n <= 0 for n in left)
    lines = spark.createDataFrame(orders, "product_id long, order_date timestamp_ntz, stockout_risk_tier string")
    got = replenishment.stockouts_by_tier(lines, spark.createDataFrame(stock + stock[:5], STOCK)).collect()
    assert {r.stockout_risk_tier: [r.lines, r.stockout_lines] for r in got} == dict(expected)
    assert all(abs(r.stockout_pct - 100 * r.stockout_lines / r.lines) <= 0.05 + 1e-9 for r in got)
