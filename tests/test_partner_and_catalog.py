"""Partner feed role binding and conforming; order lines against the catalog."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from orderlens.operators import catalog
from orderlens.plans import partner

MISLEADING = T.StructType(
    [
        T.StructField("payment_type", T.StringType()),
        T.StructField("days_to_ship", T.IntegerType()),
        T.StructField("discount_amount", T.DoubleType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("ship_date", T.TimestampNTZType()),
        T.StructField("lead_time", T.IntegerType()),
        T.StructField("market", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("profit_ratio", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
    ]
)


def test_partner_feed_binding_on_real_headers(spark, sf001):
    bound = {r.role: r.column_name for r in partner.bind_partner_roles(spark, sf001).collect()}
    assert bound == {
        "sales": "sales", "order_date": "order_date_utc", "ship_date": "ship_date", "product_type": "product_category",
        "market": "market", "quantity": "qty", "profit": "profit",
    }
    headers = partner.normalize_partner_headers(spark, sf001).collect()
    assert headers[0].position == 1 and all(h.column_name == h.source_column for h in headers)


def test_catalog_reports(spark):
    products = spark.createDataFrame(
        [(1, "Saw", "Tools", "Hardware", 1.0, None, True, dt.datetime(2024, 1, 1)),
         (2, "Kite", "Toys", "Play", 1.0, 0.5, True, dt.datetime(2024, 1, 1))],
        "product_id long, product_name string, product_type string, department string, list_price double, "
        "unit_cost double, is_active boolean, created_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(1, "Tools", 10.0, 1.0, dt.datetime(2024, 1, 2)), (1, "TOOLS", 5.0, 2.0, dt.datetime(2024, 1, 3)),
         (3, "Toys", 7.0, 1.0, dt.datetime(2024, 2, 3))],
        "product_id long, product_type string, sales double, quantity double, order_date timestamp_ntz",
    )
    by_product = [tuple(r) for r in catalog.sales_by_catalog_product(lines, products).collect()]
    assert by_product == [(1, "Saw", "Tools", "Hardware", 2, 3.0, 15.0), (2, "Kite", "Toys", "Play", 0, 0.0, 0.0)]
    assert [tuple(r) for r in catalog.category_mismatch_report(lines, products).collect()] == [("Tools", "TOOLS", 1)]
    assert [tuple(r) for r in catalog.department_monthly_sales(lines, products).collect()] == [("2024-01", "Hardware", 2, 15.0, 3.0)]
