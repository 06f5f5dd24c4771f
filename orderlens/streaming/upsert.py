"""Streaming current-lines table: every landed batch is merged by line_id, newest version wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.current_lines import merge_latest, read_current
from orderlens.session import prepare, source_tag, stream_state_dir
from orderlens.sources.order_lines import ORDER_LINE_SCHEMA
from orderlens.sources.tables import table_location
from orderlens.streaming.bronze import read_landed_stream


def current_location(spark: SparkSession, source: str) -> str:
    """Location of the streaming current-lines table for one source."""
    return table_location(spark, f"stream_current_order_lines_{source_tag(source)}")


def upsert_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> str:
    """Merge every available batch into the current-lines table; return its location."""
    prepare(spark)
    table = current_location(spark, source)
    stream = read_landed_stream(spark, source, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, _id: merge_latest(spark, table, df))
        .option("checkpointLocation", stream_state_dir(spark, "current_order_lines", source))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def read_current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The current-lines table in landed column order."""
    return read_current(spark, table, ORDER_LINE_SCHEMA)
