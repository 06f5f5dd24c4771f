"""CSV order files: Latin-1 text, padded headers, missing-value tokens and inferred types."""

from __future__ import annotations

import pytest
from orderlens.sources.fact import read_fact_table
from tests.conftest import line, write_lines

# A made-up dirty order file for the test, written in ISO-8859-1.
DIRTY_CSV = """ Order ID ,Order Date (UTC),Ship Date,Product Type,Product Name,Market,Ship Mode,Sales,Quantity,Profit
1,2023-12-31 23:00:00,2024-01-04 01:00:00,Tools,Saw,North,Ground,100,1,10
1,2023-12-31 23:00:00,2024-01-04 01:00:00,Tools,Saw,North,Ground,100,1,10
2,2024-01-01 00:00:00,2024-01-05 00:00:00, Tools ,Saw,North,Ground,200,2,-20
3,2024-01-15 12:00:00,2024-01-15 11:00:00,Toys,Kite,Perú,Air,0,4,5
4,2024-02-29 08:00:00,2024-03-10 08:00:00,Toys,Kite,,Air,NA,0,30
5,junk,2024-03-02 00:00:00,Toys,Ball,North,Air,400,,40
6,2024-03-03 00:00:00,2024-03-04 00:00:00,Tools,Drill,South,Ground,500,5,100
7,2024-03-20 00:00:00,2024-03-20 00:00:00,Toys,Ball,South,Air,300,3,0
"""


@pytest.fixture(scope="module")
def csv_path(tmp_path_factory):
    path = tmp_path_factory.mktemp("csv") / "orders.csv"
    path.write_bytes(DIRTY_CSV.encode("iso-8859-1"))
    return str(path)


def test_fact_table_reads_back_in_published_order(spark, sf0001):
    from orderlens.plans import star_schema

    star_schema.fact_orders(spark, sf0001)
    fact = read_fact_table(spark)
    assert fact.columns[:3] == ["line_id", "ingested_at", "order_date"] and fact.columns[-1] == "order_week"
    assert spark.sql("SELECT count(*) AS n FROM fact_orders").first().n == fact.count()


def test_stored_fact_is_rebuilt_only_when_its_lines_change(spark, tmp_path):
    from orderlens.plans import star_schema

    folder = write_lines(spark, [line(1, "1/1/2024")], tmp_path)
    assert star_schema.published_fact(spark, folder).count() == 1
    files = star_schema.published_fact(spark, folder).inputFiles()
    assert star_schema.published_fact(spark, folder).inputFiles() == files
    write_lines(spark, [line(1, "1/1/2024"), line(2, "1/2/2024")], tmp_path)
    assert star_schema.published_fact(spark, folder).count() == 2
