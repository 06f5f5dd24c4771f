"""Baskets, customer sketches, demand plans, name matching and overdue alerts against plain versions; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth

from orderlens.operators import baskets, customers, demand_plan, name_match
from orderlens.session import stream_state_dir
from orderlens.streaming.overdue import PROMISES, SCANS, overdue_stream, read_overdue

DAY = dt.timedelta(days=1)


def test_products_bought_together_match_counted_sets(spark):
    rng = random.Random(2)
    orders = {i: {rng.choice([1, 1, 2, 3, 10, 20]) for _ in range(rng.randint(1, 5))} for i in range(300)}
    rows = [(i, p) for i, items in orders.items() for p in items] * 2  # every line twice
    got = baskets.products_bought_together(spark.createDataFrame(rows, "order_id long, product_id long"), least_orders=12)
    counts = Counter(c for items in orders.values() for n in range(1, 6) for c in combinations(sorted(items), n))
    expected = {}
    for items, held in counts.items():
        for one in items if len(items) > 1 and held >= 12 else ():
            others = tuple(i for i in items if i != one)
            confidence = held / counts[others]
            expected[",".join(map(str, others)), one] = (held, pytest.approx(confidence), pytest.approx(confidence / (counts[(one,)] / 300)))
    assert {(r.antecedent, r.consequent): (r.orders, r.confidence, r.lift) for r in got.collect()} == expected
    assert any(len(k[0].split(",")) > 1 for k in expected)


def test_a_set_in_exactly_enough_orders_is_frequent(spark):
    for total, needed in ((30, 10), (49, 10), (101, 11)):
        rows = [(i, p) for i in range(total) for p in ((1, 2) if i < needed else (3,))]
        got = baskets.products_bought_together(spark.createDataFrame(rows, "order_id long, product_id long"), least_orders=needed)
        assert got.count() == 2, total
    assert baskets.products_bought_together(spark.createDataFrame([], "order_id long, product_id long")).count() == 0


def test_active_customers_over_any_window(spark):
    rng, start = random.Random(4), dt.datetime(2024, 1, 1, 9)
    rows = [(rng.choice("ab"), start + rng.choice([0, 1, 2, 5, 40, 41, 300, 420]) * DAY, rng.randrange(60)) for _ in range(500)]
    lines = spark.createDataFrame([*rows, ("a", None, 1)], "market string, order_date timestamp_ntz, customer_id long")
    got = customers.active_customers(customers.daily_customer_sketches(lines), (1, 7, 30, 365)).collect()
    by_day = defaultdict(set)
    for market, at, customer in rows:
        by_day[market, at.date()].add(customer)
    assert len(got) == len(by_day)
    for r in got:
        for days in (1, 7, 30, 365):
            exact = set().union(*(c for (m, d), c in by_day.items() if m == r.market and 0 <= (r.order_day - d).days < days))
            assert abs(r[f"customers_{days}d"] - len(exact)) <= max(1, 0.05 * len(exact)), (r, days)


def test_demand_plan_adds_up_and_follows_the_season(spark):
    products = [(1, "Saws", "Tools"), (2, "Saws", "Tools"), (3, "Tents", "Outdoor"), (4, "Tents", "Outdoor")]
    rows, known = [], {}
    for month in range(48):
        at = dt.datetime(2021 + month // 12, month % 12 + 1, 3)
        for product in (1, 2, 3):
            sales = product * (100 + 2.0 * month + (80 if month % 12 == 11 else 0))
            rows.append((product, at, sales))
            known[product, at.strftime("%Y-%m")] = sales
    rows.append((99, dt.datetime(2025, 6, 1), 1e6))  # not in the catalog
    lines = spark.createDataFrame(rows, "product_id long, order_date timestamp_ntz, sales double")
    plan = demand_plan.demand_plan(lines, spark.createDataFrame(products, "product_id long, product_type string, department string")).collect()
    by = {(r.level, r.name, r.period): r for r in plan}
    assert len(by) == len(plan) == (4 + 2 + 2 + 1) * 12
    for r in plan:
        assert (r.actual_sales is None) == (r.type == "forecast") and (r.period > "2024-12") == (r.type == "forecast")
        if r.level == "product" and r.type == "backtest":
            assert r.actual_sales == known.get((int(r.name), r.period), 0.0)
            assert r.forecast_sales == pytest.approx(r.actual_sales, abs=1e-6)  # the made-up sales are a line and a season
    for period in {r.period for r in plan}:
        parts = {p: by["product", str(p), period].forecast_sales for p in (1, 2, 3, 4)}
        assert by["total", "all", period].forecast_sales == pytest.approx(sum(parts.values()))
        assert by["category", "Saws", period].forecast_sales == pytest.approx(parts[1] + parts[2])
        assert by["department", "Outdoor", period].forecast_sales == pytest.approx(parts[3] + parts[4])


def test_short_histories_have_a_plan():
    assert demand_plan.forecast_weights(5, 4) == {}
    one = demand_plan.forecast_weights(5, 5)
    assert [round(w, 9) for w in one.values()] == [1.0] * 6
    line = demand_plan.forecast_weights(0, 9)
    assert sum(w * m for (m, at), w in line.items() if at == 12) == pytest.approx(12)


def edit_distance(a: str, b: str) -> int:
    row = np.arange(len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row[0] = row.copy(), i
        for j, y in enumerate(b, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
    return int(row[-1])


def test_nearest_names_match_brute_force(spark):
    rng = random.Random(6)
    names = ["", "a", "Ab", "Saw", "saw", "Hand  Saw", "Ünder lamp"] + ["".join(rng.choices("abc ", k=rng.randint(3, 12))) for _ in range(80)]
    typed = ["", "x", "SWA", " hand\tsaw　", "ünderlamp", None]
    for name in names:
        letters = list(name)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randint(0, 1)] = rng.choices("abcX", k=rng.randint(0, 1))
        typed.append("".join(letters))
    plain = lambda s: " ".join(s.split()).lower()
    expected = set()
    for t in filter(lambda t: t is not None, typed):
        distances = {i: edit_distance(plain(t), plain(n)) for i, n in enumerate(names)}
        least = min(distances.values())
        expected |= {(t, i, d) for i, d in distances.items() if d == least <= 2}
    products = spark.createDataFrame(list(enumerate(names)), "product_id long, product_name string")
    got = name_match.match_products(spark.createDataFrame([(t,) for t in typed], "typed_name string"), products).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_overdue_alerts_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    rng, start = random.Random(8), dt.datetime(2024, 3, 1)
    promises, scans, expected = [], [], set()
    for line in range(200):
        arrived = start + rng.randrange(40 * 24 * 60) * dt.timedelta(minutes=1)
        promised = (arrived + rng.randint(-5, 9) * DAY).date()
        due = max(dt.datetime.combine(promised + DAY, dt.time()), arrived)
        scanned = rng.choice([None, due, due + dt.timedelta(seconds=1), arrived - DAY, arrived + rng.randint(0, 12) * DAY])
        promises.append((line, "Carrier", promised, arrived))
        if scanned:
            scans.append((line, scanned))
        if scanned is None or scanned > due:
            expected.add((line, "Carrier", promised, due))
    end = max([p[3] for p in promises] + [s[1] for s in scans])
    promises.append((None, None, None, end + dt.timedelta(hours=1, seconds=1)))
    scans.append((None, end + dt.timedelta(hours=1, seconds=1)))
    expected = {e for e in expected if e[3] <= end}

    def land(folder, schema, rows, at, parts, which):
        rows = sorted(rows, key=lambda r: r[at])
        for part in which:
            span = rows[len(rows) * part // parts : len(rows) * (part + 1) // parts]
            spark.createDataFrame(span, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / folder))

    def alerts(files):
        location = overdue_stream(spark, str(tmp_path / "promises"), str(tmp_path / "scans"), max_files_per_trigger=files)
        return [tuple(r) for r in read_overdue(spark, location).collect()]

    # Most promises land before most scans; the stream stops and goes on in between.
    land("promises", PROMISES, promises, 3, 4, range(3))
    land("scans", SCANS, scans, 1, 4, range(1))
    early = alerts(1)
    assert set(early) < expected
    land("promises", PROMISES, promises, 3, 4, range(3, 4))
    land("scans", SCANS, scans, 1, 4, range(1, 4))
    done = alerts(1)
    assert len(done) == len(expected) and set(done) == expected


def test_overdue_stream_keeps_no_row_per_promise_besides_the_promise(spark, tmp_path):
    """Made-up promises without a scan: nothing but the clock row of the scans may wait among the scans."""
    start = dt.datetime(2024, 3, 1)
    rows = [(i, "Carrier", dt.date(2024, 3, 5), start + i * dt.timedelta(minutes=1)) for i in range(50)]
    spark.createDataFrame(rows, PROMISES).write.parquet(str(tmp_path / "promises"))
    spark.createDataFrame([(None, start + 9 * DAY)], SCANS).write.parquet(str(tmp_path / "scans"))
    overdue_stream(spark, str(tmp_path / "promises"), str(tmp_path / "scans"))
    state = stream_state_dir(spark, "overdue_deliveries", str(tmp_path / "promises"))
    assert spark.read.format("statestore").option("joinSide", "right").load(state).count() <= 1


def test_pattern_growth_is_dealt_to_tasks_by_the_number_of_orders(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(baskets, "FPGrowth", lambda numPartitions, **rest: tasks.append(numPartitions) or FPGrowth(numPartitions=numPartitions, **rest))
    monkeypatch.setattr(baskets, "ORDERS_PER_TASK", 2)
    rows = [(i, p) for i in range(100) for p in (1, 2)]
    assert baskets.products_bought_together(spark.createDataFrame(rows, "order_id long, product_id long")).count() == 2
    assert tasks == [50]
