"""Exact medians by range narrowing, checked against a brute-force median."""

from __future__ import annotations

import json
import os
import random
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.functions.quantiles import column_statistics, exact_medians


def brute_median(values):
    vals = sorted(v for v in values if v is not None and v == v)
    if not vals:
        return None
    n = len(vals)
    return (vals[(n - 1) // 2] + vals[n // 2]) / 2


def test_global_medians_with_nulls_and_nan(spark):
    rows = [(1.0, 5), (None, 3), (float("nan"), None), (4.0, 3), (2.5, 1), (2.5, None)]
    df = spark.createDataFrame(rows, "a double, b int")
    got = {r.column: r.median for r in exact_medians(df, ["a", "b"]).collect()}
    assert got == {"a": 2.5, "b": 3.0}


def test_all_null_column_has_no_row(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    got = {r.column: r.median for r in exact_medians(df, ["a", "b"]).collect()}
    assert got == {"b": 1.5}


def test_narrowing_path_matches_brute_force(spark):
    rng = random.Random(7)
    # A hot group holding most rows, a tiny group, a null group and heavy ties.
    rows = [("hot", round(rng.gauss(100, 30), 2)) for _ in range(3000)]
    rows += [("hot", 42.0)] * 500
    rows += [("small", float(v)) for v in (3, 1, 2, 2)]
    rows += [(None, float(v)) for v in (10, 20)]
    rows += [("wide", v) for v in (-1e300, 1e300, 0.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        r.g: r.median
        for r in exact_medians(df, ["v"], by=["g"], final_rows=2).collect()
    }
    for g in ("hot", "small", None, "wide"):
        assert got[g] == brute_median([v for k, v in rows if k == g]), g


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=1, max_size=60))
def test_property_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.median for r in exact_medians(df, ["v"], final_rows=1).collect()]
    present = [v for v in values if v is not None]
    if not present:
        assert got == []
    else:
        assert got == [float(np.median(present))]


def test_more_groups_than_a_driver_should_hold(spark):
    df = spark.range(120_000).selectExpr("id % 60000 AS g", "CAST(id AS DOUBLE) AS v")
    medians = exact_medians(df, ["v"], by=["g"], final_rows=1)
    assert medians.where("median = g + 30000").count() == 60_000


#: Two million continuous values, nearly all in one group: figures of the whole table, then per group.
HOT_GROUP = """
import sys
from orderlens.functions.quantiles import column_statistics
from orderlens.session import build_session

folder = sys.argv[1]
spark = build_session("local[4]", **{
    "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": f"{folder}/checkpoints",
    "spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{folder}", "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.compress": "false",
})
df = spark.range(0, 2_000_000, 1, 8).selectExpr("if(id < 1000000, 1, if(id % 1000 = 0, 2, 1)) AS g", "pmod(id * 7919, 2000000) + 0.5D AS v")
whole = column_statistics(df, ["v"], final_rows=1000).first()
groups = {r.g: r.n for r in column_statistics(df, ["v"], by=["g"], final_rows=1000).collect()}
assert (whole.n, whole.median) == (2_000_000, 1_000_000.0), whole
assert groups == {1: 1_999_000, 2: 1_000}, groups
spark.stop()
"""


def test_no_task_reads_more_than_its_share_of_a_hot_group(tmp_path):
    root = Path(__file__).resolve().parents[1]
    subprocess.run([sys.executable, "-c", HOT_GROUP, str(tmp_path)], check=True, cwd=tmp_path, env={**os.environ, "PYTHONPATH": str(root)})
    (log,) = (p for p in tmp_path.iterdir() if p.is_file())
    tasks = [e["Task Metrics"] for e in map(json.loads, log.open()) if e["Event"] == "SparkListenerTaskEnd"]
    shuffled = [t["Shuffle Read Metrics"]["Total Records Read"] for t in tasks]
    assert len(tasks) > 16 and 0 < max(shuffled) < 2_000_000 / 8 / 10
    assert max(t["Input Metrics"]["Records Read"] for t in tasks) <= 2 * 2_000_000 / 8


def test_statistics_count_nulls_and_sum_exactly(spark):
    df = spark.createDataFrame([("a", 0.1, 1), ("a", 0.2, None), ("a", None, 3), (None, float("nan"), 4)], "g string, v double, w int")
    got = {(r.g, r.column): (r.n, r.nulls, r.median, r["sum"]) for r in column_statistics(df, ["v", "w"], ["g"], moments=["v"]).collect()}
    assert got == {
        ("a", "v"): (2, 1, pytest.approx(0.15), Decimal("0.300000")), ("a", "w"): (2, 1, 2.0, None),
        (None, "v"): (0, 1, None, None), (None, "w"): (1, 0, 4.0, None),
    }
