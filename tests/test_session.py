"""Checkpoints and session settings."""

from __future__ import annotations

import time

from orderlens.session import DROP_SHUFFLES_CONF, reliable_checkpoint


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_") and name.endswith(".data")}


def test_checkpoint_leaves_no_shuffle_files(spark):
    before, (key,) = _shuffle_files(spark), DROP_SHUFFLES_CONF
    setting = spark.conf.get(key)
    counts = reliable_checkpoint(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count())
    deadline = time.monotonic() + 20
    while _shuffle_files(spark) - before and time.monotonic() < deadline:  # Spark removes files in the background
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert {r.k: r["count"] for r in counts.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}
    assert spark.conf.get(key) == setting
