"""Session defaults and the shared locations jobs use for checkpoints and streams."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


#: Streams keep their state in RocksDB; each store holds little of it in memory before it goes to disk.
DISK_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
}

#: Shuffle files go as soon as the query that wrote them has ended.
DROP_SHUFFLES_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def build_session(master: str = "local[*]", app_name: str = "orderlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, dynamic partition overwrite)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results: wall-clock times are read and written in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (it has to be visible to every executor).  In a
    local session without one, a fresh temporary folder is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="orderlens-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cut its lineage and drop the shuffle files that led to it.

    Spark otherwise keeps them until its driver collects garbage, so a job of many steps would hold those of all steps on disk.
    """
    checkpoint_root(df.sparkSession)
    with settings(df.sparkSession, DROP_SHUFFLES_CONF):
        # A plan takes the setting that holds when it is made.
        return df.select("*").checkpoint(eager=True)


def stream_state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint folder of a streaming job for one source.

    Uses ``spark.sql.streaming.checkpointLocation`` when set, else the shared
    checkpoint folder.  The source path is hashed into the name so that one job
    over two sources keeps two independent progress logs.
    """
    root = spark.conf.get("spark.sql.streaming.checkpointLocation", None) or f"{checkpoint_root(spark)}/streams"
    return f"{root.rstrip('/')}/{job}/{source_tag(source)}"


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state on local disks instead of in memory; the session's settings are put back."""
    return settings(spark, DISK_STATE_CONF)


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside; those from before are put back."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def source_tag(source: str) -> str:
    """Short stable tag of a source path, used in table and checkpoint names."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
