"""Reading the published order fact back for ad hoc analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.star import FACT_COLUMNS
from orderlens.sources.tables import qualified, read_table


def read_fact_table(spark: SparkSession, name: str = "fact_orders", view: str | None = "fact_orders") -> DataFrame:
    """The whole fact in its published column order, also registered as a temporary view for SQL.

    The partition column is stored last on disk; it is moved back here.  Fails
    with the table name when the fact has not been published.
    """
    if not spark.catalog.tableExists(qualified(spark, name).replace("`", "")):
        raise FileNotFoundError(f"table not found: {name}; run the star-schema job first")
    df = read_table(spark, name)
    df = df.select(*[c for c in FACT_COLUMNS if c in df.columns])
    if view:
        df.createOrReplaceTempView(view)
    return df
