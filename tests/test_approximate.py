"""Approximate results stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderlens.plans import cleaning, kpis
from orderlens.plans.flows import clean_lines, deduped_lines, fact_rows


def within_rank(value, values, q, slack=0.01):
    vals = sorted(values)
    n = len(vals)
    lo = max(1, math.floor((q - slack) * n))
    hi = min(n, math.ceil((q + slack) * n))
    return vals[lo - 1] <= value <= vals[hi - 1]


def test_approx_median_imputation_within_one_percent(spark, sf001):
    d = deduped_lines(spark, sf001)
    got = {r.column: r for r in cleaning.approx_median_imputation(spark, sf001).collect()}
    for c in ("sales", "quantity", "profit"):
        vals = [r[0] for r in d.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect()]
        assert got[c].nulls_filled == d.where(F.col(c).isNull()).count()
        assert within_rank(got[c].fill_value, vals, 0.5)


def test_approx_median_margin_and_delay_quantiles(spark, sf001):
    fact = fact_rows(spark, sf001)
    margins = [r[0] for r in fact.where("profit_margin_pct IS NOT NULL").select("profit_margin_pct").collect()]
    m = kpis.approx_median_margin(spark, sf001).first()
    assert m.margin_rows == len(margins) and within_rank(m.median_margin_pct, margins, 0.5)
    for r in kpis.approx_delay_quantiles_by_market(spark, sf001).collect():
        delays = [x[0] for x in fact.where(F.col("market") == r.market).where("delivery_delay_days IS NOT NULL").select("delivery_delay_days").collect()]
        assert r.delayed_lines == len(delays)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(v, delays, q), (r.market, q)


def test_approx_distinct_within_five_percent(spark, sf001):
    clean = clean_lines(spark, sf001)
    exact = {
        r.market: r
        for r in clean.groupBy("market").agg(F.count_distinct("order_id").alias("o"), F.count_distinct("customer_id").alias("c"), F.count("*").alias("n")).collect()
    }
    for r in kpis.approx_distinct_orders_by_market(spark, sf001).collect():
        e = exact[r.market]
        assert r.lines == e.n
        for got, want in ((r.approx_orders, e.o), (r.approx_customers, e.c)):
            assert got == want if want < 100 else abs(got - want) <= 0.05 * want
