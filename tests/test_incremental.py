"""The order fact kept up to date by months of landed lines, against one built anew from all of them."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from orderlens.functions.value_counts import statistics_as_of, value_counts
from orderlens.plans import incremental, star_schema
from orderlens.plans.flows import fact_rows
from orderlens.sources.tables import read_table
from tests.conftest import line, write_lines


def landed(line_id: int, month: int, **values) -> dict:
    return line(line_id, "1/5/2024 9:00", ingested_at=dt.datetime(2024, month, 3, 0, 0, line_id % 60), **values)


MONTHS = {
    1: [landed(1, 1, sales=10.0, quantity=1), landed(1, 1, sales=10.0, quantity=1), landed(2, 1, sales=None, quantity=4)],
    2: [landed(1, 2, sales=30.0, quantity=2), landed(3, 2, sales=float("nan"), profit=None), landed(4, 2, sales=-2.5)],
    3: [landed(5, 3, sales=100.0, quantity=None, market=None)],
}


def _applied(spark, folder) -> list[tuple]:
    return sorted(tuple(r) for r in incremental.run_incremental_etl(spark, folder).collect())


def _fact(df) -> list[str]:
    return sorted(str(r) for r in df.collect())


def test_months_applied_one_by_one(spark, tmp_path):
    expected = [
        # 10 and a gap at 10; then -2.5, 10, 30 and two gaps at 10; then 100 joins and the median is 20.
        ("2024-01", 2, 2, 10.0, 2.5, 10.0, 20.0),
        ("2024-02", 3, 5, 10.0, 1.0, 10.0, 57.5),
        ("2024-03", 1, 6, 20.0, 1.0, 10.0, 177.5),
    ]
    rows = []
    for month, new in MONTHS.items():
        rows += new
        folder = write_lines(spark, rows, tmp_path)
        assert _applied(spark, folder) == expected[:month]
        columns = star_schema.star.FACT_COLUMNS
        assert _fact(read_table(spark, "fact_orders", columns)) == _fact(fact_rows(spark, folder).select(*columns))
    before = _fact(read_table(spark, "fact_orders"))
    assert _applied(spark, folder) == expected
    assert _fact(read_table(spark, "fact_orders")) == before
    assert star_schema.published_fact(spark, folder).count() == 6


def test_earlier_months_are_not_read_again(spark, tmp_path):
    folder = write_lines(spark, MONTHS[1] + MONTHS[2], tmp_path)
    first = _applied(spark, folder)
    # Only lines from February on are left in the landing folder.
    folder = write_lines(spark, MONTHS[2] + MONTHS[3], tmp_path)
    again = _applied(spark, folder)
    assert again[:2] == first
    assert again[2][:3] == ("2024-03", 1, 6)


def test_months_still_filling_are_completed(spark, tmp_path):
    _applied(spark, write_lines(spark, MONTHS[1] + MONTHS[2][:1], tmp_path))
    rows = _applied(spark, write_lines(spark, MONTHS[1] + MONTHS[2], tmp_path))
    assert [r[:3] for r in rows] == [("2024-01", 2, 2), ("2024-02", 3, 5)]


def test_no_lines(spark, tmp_path):
    assert _applied(spark, write_lines(spark, [], tmp_path)) == []
    assert read_table(spark, "fact_orders").count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_running_statistics_equal_those_of_all_values(spark, seed):
    draw = random.Random(seed)
    values = [
        (f"b{draw.randrange(5)}", draw.choice([None, float("nan"), 0.0, -0.0, 1e-300, -1e12, draw.gauss(0, 100), float(draw.randrange(-3, 4))]))
        for _ in range(600)
    ]
    counts = value_counts(spark.createDataFrame(values, "batch string, x double"), ["x"])
    found = {r.batch: r for r in statistics_as_of(counts, ["b1", "b2", "b4"]).where(F.col("column") == "x").collect()}
    assert set(found) == {"b1", "b2", "b4"}
    for batch, row in found.items():
        so_far = [v for b, v in values if b <= batch]
        known = [v for v in so_far if v is not None and v == v]
        assert (row.n, row.nulls, row.median) == (len(known), len(so_far) - len(known), statistics.median(known))
        assert float(row["sum"]) == pytest.approx(sum(known), abs=1e-3)
