"""Column helpers: rounding, text, time parsing and header names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.numeric import exact_sum, round_half_away, round_half_even
from orderlens.functions.text import MISSING_TOKENS, normalize_headers, null_missing_tokens, strip_whitespace
from orderlens.functions.timeparse import parse_timestamp


def test_rounding_rules(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.125,), (-0.0001,)], "x double")
    rows = df.select(
        round_half_away("x", 2).alias("a2"), round_half_away("x", 0).alias("a0"), round_half_even("x", 0).alias("e0"),
        round_half_even("x", 2).alias("e2"),
    ).collect()
    # 1.005 is stored as 1.00499999..., so scaling then rounding gives 1.0, as a decimal engine does.
    assert [r.a2 for r in rows] == [1.0, 2.5, -2.5, 0.13, 0.0]
    assert [r.a0 for r in rows] == [1.0, 3.0, -3.0, 0.0, 0.0]
    assert [r.e0 for r in rows] == [1.0, 2.0, -2.0, 0.0, 0.0]
    assert [r.e2 for r in rows] == [1.0, 2.5, -2.5, 0.12, 0.0]
    # Negative zero is normalised so that equal results hash equally.
    assert str(rows[4].a2) == "0.0"


def test_exact_sum_is_order_independent(spark):
    values = [0.1] * 10 + [1e6, -1e6]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    one = df.repartition(1).agg(exact_sum("x").alias("s")).first().s
    many = df.repartition(7).agg(exact_sum("x").alias("s")).first().s
    assert one == many == 1.0


# Made-up time texts for the test, including deliberately broken ones.
@pytest.mark.parametrize(
    "text,expected",
    [
        ("7/4/2023 9:05", dt.datetime(2023, 7, 4, 9, 5)),
        ("07/04/2023 09:05:30", dt.datetime(2023, 7, 4, 9, 5, 30)),
        ("7/4/2023", dt.datetime(2023, 7, 4)),
        ("2023-07-04 09:05:00", dt.datetime(2023, 7, 4, 9, 5)),
        ("2023-7-4 09:05:00", dt.datetime(2023, 7, 4, 9, 5)),
        ("  7/4/2023 9:05\t", dt.datetime(2023, 7, 4, 9, 5)),
        ("2/29/2024 23:59", dt.datetime(2024, 2, 29, 23, 59)),
        ("2/30/2024 10:00", None),
        ("31/12/2023 08:00", None),
        ("12/31/2023 25:00", None),
        ("0/0/0000", None),
        ("12:30", None),
        ("junk", None),
        ("TBD", None),
        ("2023-07-04", None),
        ("7/4/23 9:05", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_timestamp(F.col("s")).alias("t")).first().t == expected


def test_missing_tokens_are_exact(spark):
    values = [*MISSING_TOKENS, " NA", "na", "TBD", "Unknown", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = [r.s for r in df.select(null_missing_tokens(F.col("s")).alias("s")).collect()]
    assert out[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == [" NA", "na", "TBD", "Unknown", None]


def test_strip_unicode_whitespace(spark):
    values = [" Tools ", "\tToys　", " Kite ", "   ", "In ner", "TOYS"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = [r.s for r in df.select(strip_whitespace(F.col("s")).alias("s")).collect()]
    assert out == ["Tools", "Toys", "Kite", "", "In ner", "TOYS"]


def test_normalize_headers():
    names = [" Order ID ", "Order Date (UTC)", "order id", "Ship-Mode", "Qty#"]
    assert normalize_headers(names) == ["order_id", "order_date_utc", "order_id_2", "shipmode", "qty"]
