"""Tables written by the jobs, and the clean CSV export.

Each table lives at ``<spark.sql.warehouse.dir>/<name>`` and is registered in
the session catalog under ``name``.  Writing a table replaces its earlier
version in full; a new session that finds the folder from an earlier run
replaces it the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SOURCE_PROPERTY = "orderlens.source_version"


def table_location(spark: SparkSession, name: str) -> str:
    """Folder of table ``name`` under the warehouse directory."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}"


def qualified(spark: SparkSession, name: str) -> str:
    """Catalog-qualified table name, so a temporary view of the same name never shadows the table."""
    return f"`{spark.catalog.currentCatalog()}`.`{spark.catalog.currentDatabase()}`.`{name}`"


def _save(writer: DataFrameWriter, spark: SparkSession, name: str) -> None:
    writer.mode("overwrite").option("path", table_location(spark, name)).saveAsTable(qualified(spark, name))


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Replace table ``name`` with ``df``, optionally partitioned by ``partition_by``."""
    writer = df.write.format(fmt).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _save(writer, df.sparkSession, name)


def read_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a written table in the given column order (partition columns are stored last)."""
    df = spark.read.table(qualified(spark, name))
    return df.select(*columns) if columns else df


def set_table_source(spark: SparkSession, name: str, version: object) -> None:
    """Note on a table which version of its input it was built from; replacing the table clears the note."""
    spark.sql(f"ALTER TABLE {qualified(spark, name)} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{version}')")


def table_source(spark: SparkSession, name: str) -> str | None:
    """The input version noted on a table; None without a note or a table."""
    if not spark.catalog.tableExists(qualified(spark, name).replace("`", "")):
        return None
    properties = spark.sql(f"SHOW TBLPROPERTIES {qualified(spark, name)}").collect()
    return next((p.value for p in properties if p.key == SOURCE_PROPERTY), None)


def write_csv_table(df: DataFrame, name: str) -> None:
    """Replace a CSV table: UTF-8 with a header row; fields with commas, quotes or line breaks are quoted."""
    writer = (
        df.write.format("csv")
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    )
    _save(writer, df.sparkSession, name)
