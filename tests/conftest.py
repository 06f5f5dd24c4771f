"""Shared fixtures: one local Spark session, the test-data folder and builders for small order lines."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from orderlens.session import build_session
from orderlens.sources.order_lines import ORDER_LINE_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        "orderlens-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.checkpoint.dir": str(scratch / "checkpoints"),
            "spark.sql.streaming.checkpointLocation": str(scratch / "streams"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


def line(
    line_id,
    order_date,
    ship_date=None,
    product_type="Tools",
    market="North",
    sales=100.0,
    quantity=1,
    profit=10.0,
    product_name="Saw",
    ship_mode="Ground",
    ingested_at=None,
    order_id=None,
    product_id=1,
    country="Norland",
    city="Port",
    customer_id=1,
    line_number=1,
    discount_rate=0.0,
    source_file="landing/f.csv",
) -> dict:
    """One raw order line with sensible defaults."""
    return {
        "line_id": line_id,
        "order_id": order_id if order_id is not None else line_id,
        "line_number": line_number,
        "customer_id": customer_id,
        "order_date": order_date,
        "ship_date": ship_date,
        "product_id": product_id,
        "product_name": product_name,
        "product_type": product_type,
        "market": market,
        "country": country,
        "city": city,
        "ship_mode": ship_mode,
        "sales": sales,
        "quantity": quantity,
        "discount_rate": discount_rate,
        "profit": profit,
        "ingested_at": ingested_at or dt.datetime(2024, 6, 1, 0, 0, 0) + dt.timedelta(seconds=line_id),
        "source_file": source_file,
    }


def write_lines(spark, rows: list[dict], folder: Path) -> str:
    """Write rows as an order_lines table in ``folder`` and return the folder."""
    df = spark.createDataFrame([tuple(r[f.name] for f in ORDER_LINE_SCHEMA.fields) for r in rows], ORDER_LINE_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(str(folder / "order_lines.parquet"))
    return str(folder)
