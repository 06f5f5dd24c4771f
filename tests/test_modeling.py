"""Sales forest and hash split: invariants, a planted signal, and the split rule."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators import ml
from orderlens.plans.modeling import holdout_split
from tests.conftest import line, write_lines
from tests.test_reports import fact


@pytest.fixture(scope="module")
def planted(spark):
    """Sales depend strongly on the month, plus noise."""
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        month = rng.randint(1, 12)
        ts = dt.datetime(2021 + rng.randint(0, 3), month, rng.randint(1, 28))
        tier = rng.choice(["Low", "Medium", "High", None])
        rows.append({"order_date": ts, "sales": 100.0 * month + rng.gauss(0, 20), "stockout_risk_tier": tier})
    return fact(spark, rows)


def test_split_follows_md5_rule(spark, planted):
    rows = ml.with_holdout(ml.feature_rows(ml.encode_risk_tier(planted))).select("line_id", "is_test").collect()
    for r in rows[:200]:
        h = int(hashlib.md5(f"{r.line_id}:42".encode()).hexdigest()[:8], 16)
        assert r.is_test == (h % 5 == 0)
    share = sum(r.is_test for r in rows) / len(rows)
    assert 0.15 < share < 0.25


def test_tier_codes_follow_label_order(spark, planted):
    codes = {r.tier_label: r.stockout_risk_tier_enc for r in ml.encode_risk_tier(planted).select("tier_label", ml.TIER_FEATURE).distinct().collect()}
    assert codes == {"High": 0, "Low": 1, "Medium": 2, "None": 3}


def test_forest_invariants(spark, planted):
    rows = ml.with_holdout(ml.feature_rows(ml.encode_risk_tier(planted)))
    settings = ml.ForestSettings(num_trees=20, max_depth=5)
    model = ml.fit_forest(rows, ml.ALL_FEATURES, settings)
    scored = ml.predict_holdout(model, rows)
    train = rows.where(~F.col("is_test")).agg(F.min("label"), F.max("label"), F.avg("label")).first()
    lo, hi, mean = train
    preds = scored.collect()
    assert preds and all(lo <= r.prediction <= hi for r in preds)
    forest_mse = sum((r.sales - r.prediction) ** 2 for r in preds) / len(preds)
    mean_mse = sum((r.sales - mean) ** 2 for r in preds) / len(preds)
    assert forest_mse < mean_mse
    m = ml.regression_metrics(scored).first()
    assert 0 <= m.mae <= m.rmse and 0 < m.r2 <= 1
    imp = ml.feature_importance(model, ml.ALL_FEATURES, spark).collect()
    assert abs(sum(r.importance for r in imp) - 1.0) < 0.0005 * len(imp)
    assert max(imp, key=lambda r: r.importance).feature == "order_month"


def test_regression_metrics_edge_cases(spark):
    same = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "sales double, prediction double")
    off = spark.createDataFrame([(5.0, 4.0), (5.0, 4.0)], "sales double, prediction double")
    one = spark.createDataFrame([(5.0, 4.0)], "sales double, prediction double")
    assert ml.regression_metrics(same).first().r2 == 1.0
    assert tuple(ml.regression_metrics(off).first()) == (1.0, 1.0, 0.0)
    assert ml.regression_metrics(one).first().r2 is None


def test_forest_of_merged_rows_counts_every_row(spark, planted):
    rows = ml.with_holdout(ml.feature_rows(ml.encode_risk_tier(planted), ["order_month"]))
    train = rows.where(~F.col("is_test")).withColumn("_deal", F.xxhash64(*ml.KEY))
    blocks = ml.merged_blocks(train, ["order_month"], 60)
    assert blocks.count() <= 60
    total = lambda df, weight: {tuple(r) for r in df.groupBy("order_month").agg(F.round(F.sum(F.col("label") * weight), 4), F.sum(weight)).collect()}
    assert total(blocks, F.col("weight")) == total(train, F.lit(1.0))
    scores = [
        ml.regression_metrics(ml.predict_holdout(ml.fit_forest(rows, ["order_month"], settings), rows, ["order_month"])).first().rmse
        for settings in (ml.ForestSettings(num_trees=20, max_depth=5, max_blocks=n) for n in (60, 10_000))
    ]
    assert scores[0] == pytest.approx(scores[1], rel=0.05)


def test_filters_on_calendar_parts_do_not_parse_times_again(spark, tmp_path):
    folder = write_lines(spark, [line(i, "1/5/2024 10:00") for i in range(3)], tmp_path)
    split = holdout_split(spark, folder)
    filters = [part for part in split._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in part]
    assert split.count() == 3 and not any("RLIKE" in part for part in filters)
