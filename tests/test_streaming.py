"""Streaming jobs: results independent of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import current_lines
from orderlens.operators.cleaning import drop_copies_by_line, drop_duplicate_lines
from orderlens.operators.current_lines import latest_versions
from orderlens.sources.order_lines import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA, read_order_lines
from orderlens.streaming import aggregates, bronze, upsert
from tests.conftest import line


def land(spark, folder, batches):
    """Write each batch of rows as its own landed file, in order."""
    folder.mkdir(parents=True, exist_ok=True)
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([tuple(r[f.name] for f in ORDER_LINE_SCHEMA.fields) for r in rows], ORDER_LINE_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(str(folder / f"part_{i:03d}"))


def flat_files(folder):
    return str(folder) + "/*/*.parquet"


def rowset(df):
    return sorted(tuple(r) for r in df.select(*ORDER_LINE_COLUMNS).collect())


def test_bronze_drops_copies_across_batches_and_restarts(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    a = line(1, "1/1/2024 9:00", ingested_at=t0)
    b = line(2, "NA", ingested_at=t0 + dt.timedelta(hours=1), market="")
    a_fix = {**a, "ingested_at": t0 + dt.timedelta(days=30), "sales": 99.0}
    src = tmp_path / "landing"
    land(spark, src, [[a, b], [a, dict(b)], [a_fix]])
    location = bronze.ingest_stream(spark, flat_files(src), max_files_per_trigger=1)
    got = rowset(bronze.read_bronze(spark, location))
    expected = rowset(drop_duplicate_lines(read_order_lines(spark, flat_files(src))))
    assert got == expected and len(got) == 3
    # A restart with nothing new, then a late file repeating an old copy, changes nothing.
    bronze.ingest_stream(spark, flat_files(src), max_files_per_trigger=1)
    land_more = tmp_path / "landing" / "late"
    land(spark, land_more, [[a]])
    bronze.ingest_stream(spark, flat_files(src), max_files_per_trigger=1)
    assert rowset(bronze.read_bronze(spark, location)) == expected


def test_stream_upsert_keeps_newest_version_in_any_order(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1)
    v1 = line(7, "1/1/2024", ingested_at=t0, sales=1.0)
    v2 = {**v1, "ingested_at": t0 + dt.timedelta(days=1), "sales": 2.0}
    v3 = {**v1, "ingested_at": t0 + dt.timedelta(days=2), "sales": 3.0}
    other = line(8, "1/2/2024", ingested_at=t0)
    src = tmp_path / "landing"
    # Newest first, an older version later, and a batch landed twice.
    land(spark, src, [[v3, other], [v1], [v2, v2], [v1]])
    table = upsert.upsert_stream(spark, flat_files(src), max_files_per_trigger=1)
    got = {r.line_id: r.sales for r in upsert.read_current_lines(spark, table).collect()}
    assert got == {7: 3.0, 8: 100.0}
    batch = latest_versions(drop_duplicate_lines(read_order_lines(spark, flat_files(src))))
    assert rowset(upsert.read_current_lines(spark, table)) == rowset(batch)


def test_daily_sales_counts_every_line_once(spark, tmp_path):
    t0 = dt.datetime(2024, 3, 1)
    rows = [
        line(1, "1/5/2024 10:00", market=" North ", sales=10.0, ingested_at=t0),
        line(2, "1/5/2024 11:00", market="North", sales=None, ingested_at=t0),
        line(3, "1/6/2024 11:00", market=None, sales=5.0, ingested_at=t0),
        line(4, "junk", market="North", sales=7.0, ingested_at=t0),
    ]
    late = line(5, "1/5/2024 12:00", market="North", sales=2.5, ingested_at=t0 + dt.timedelta(days=300))
    src = tmp_path / "landing"
    land(spark, src, [rows, [rows[0], late]])
    location = aggregates.daily_sales_stream(spark, flat_files(src), max_files_per_trigger=1)
    got = sorted(tuple(r) for r in aggregates.read_daily_sales(spark, location).collect())
    assert got == [(dt.date(2024, 1, 5), "North", 3, 12.5), (dt.date(2024, 1, 6), "Unknown", 1, 5.0)]
    # The second batch changed one day, so it wrote only that day's totals.
    assert [r.lines for r in spark.read.parquet(f"{location}/batch=1").collect()] == [3]


def test_daily_sales_after_a_lost_checkpoint(spark, tmp_path, monkeypatch):
    rows = [line(i, "1/5/2024 10:00", sales=1.0) for i in range(3)]
    src = tmp_path / "landing"
    land(spark, src, [[r] for r in rows])
    for attempt in range(2):
        monkeypatch.setattr(aggregates, "stream_state_dir", lambda *_, n=attempt: str(tmp_path / f"state{n}"))
        location = aggregates.daily_sales_stream(spark, flat_files(src), max_files_per_trigger=1)
        assert [tuple(r) for r in aggregates.read_daily_sales(spark, location).collect()] == [(dt.date(2024, 1, 5), "North", 3, 3.0)]


def test_monthly_watermark_discards_lines_that_land_too_late(spark, tmp_path):
    t0 = dt.datetime(2025, 1, 1)
    jan = line(1, "1/10/2024", sales=1.0, ingested_at=t0)
    feb = line(2, "2/10/2024", sales=2.0, ingested_at=t0 + dt.timedelta(seconds=1))
    jun = line(3, "6/10/2024", sales=6.0, ingested_at=t0 + dt.timedelta(seconds=2))
    late_jan = line(4, "1/20/2024", sales=100.0, ingested_at=t0 + dt.timedelta(seconds=3))
    dec = line(5, "12/10/2024", sales=12.0, ingested_at=t0 + dt.timedelta(seconds=4))
    src = tmp_path / "landing"
    land(spark, src, [[jan, feb], [jun], [late_jan], [dec]])
    location = aggregates.monthly_sales_watermarked(spark, flat_files(src), "31 days", max_files_per_trigger=1)
    got = sorted((r.month, r.lines, r.sales) for r in spark.read.parquet(location).collect())
    # January closed when June arrived, so the late January line is not counted; June closed with December.
    assert got == [(dt.date(2024, 1, 1), 1, 1.0), (dt.date(2024, 2, 1), 1, 2.0), (dt.date(2024, 6, 1), 1, 6.0)]


def test_merge_recovers_lines_of_a_half_replaced_bucket(spark, tmp_path, monkeypatch):
    location = str(tmp_path / "current")

    def merge(*rows):
        batch = spark.createDataFrame([tuple(r[f.name] for f in ORDER_LINE_SCHEMA.fields) for r in rows], ORDER_LINE_SCHEMA)
        current_lines.merge_latest(spark, location, batch, buckets=1)

    def crash(spark, location, schema):
        """Stop after the old files are gone and before the new ones are in place."""
        empty = spark.createDataFrame([], schema).write.mode("overwrite").option("partitionOverwriteMode", "static")
        empty.partitionBy("_bucket").parquet(location)
        raise RuntimeError("executor lost")

    merge(line(1, "1/1/2024"), line(2, "1/2/2024"))
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(current_lines, "_publish", crash)
        merge(line(3, "1/3/2024"))
    assert current_lines.read_current(spark, location, ORDER_LINE_SCHEMA).isEmpty()
    for _ in range(2):
        merge(line(3, "1/3/2024"))
        got = [r.line_id for r in current_lines.read_current(spark, location, ORDER_LINE_SCHEMA).collect()]
        assert sorted(got) == [1, 2, 3]


def test_mistyped_future_order_closes_no_month(spark, tmp_path):
    t0 = dt.datetime(2024, 6, 1)
    rows = [line(1, "4/10/2024", sales=1.0, ingested_at=t0), line(2, "4/10/2099", sales=9.0, ingested_at=t0)]
    later = line(3, "4/20/2024", sales=2.0, ingested_at=t0 + dt.timedelta(days=1))
    closing = line(4, "9/1/2024", ingested_at=t0 + dt.timedelta(days=100))
    src = tmp_path / "landing"
    land(spark, src, [rows, [later], [closing]])
    location = aggregates.monthly_sales_watermarked(spark, flat_files(src), "31 days", max_files_per_trigger=1)
    got = [(r.month, r.lines, r.sales) for r in spark.read.schema(aggregates.FINAL_MONTHS).parquet(location).collect()]
    assert got == [(dt.date(2024, 4, 1), 2, 3.0)]


def test_latest_versions_shuffle_whole_lines_once(spark):
    rows = [line(1, "1/1/2024"), line(1, "1/1/2024"), line(2, "1/2/2024")]
    lines = spark.createDataFrame([tuple(r[f.name] for f in ORDER_LINE_SCHEMA.fields) for r in rows], ORDER_LINE_SCHEMA)
    latest = latest_versions(drop_copies_by_line(lines))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange") :]
    assert sorted(r.line_id for r in latest.collect()) == [1, 2]
