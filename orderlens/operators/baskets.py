"""Products that are ordered together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Orders per task that grows patterns.
ORDERS_PER_TASK = 50_000


def products_bought_together(lines: DataFrame, least_orders: int = 10, one_in: int = 10_000) -> DataFrame:
    """Every set of two or more products that is frequent in orders, as one rule per product in it.

    A set is frequent when at least ``least_orders`` orders, and one in
    ``one_in`` of all, hold all of it.  The rule's consequent is one of its
    products, the antecedent the others.  Pattern growth keeps a tree of
    frequent products per task, so no pairs of an order's products are shuffled.
    """
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    total = lines.select("order_id").distinct().count()
    if not total:
        return lines.sparkSession.createDataFrame([], "antecedent string, consequent long, orders long, confidence double, lift double")
    needed = max(least_orders, -(-total // one_in))
    # Half an order less, as the share is turned back into a count and rounded up.
    # Each task keeps the orders that hold its products, so their number follows that of the orders.
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-total // ORDERS_PER_TASK))
    growth = FPGrowth(itemsCol="items", minSupport=min((needed - 0.5) / total, 1.0), numPartitions=tasks)
    frequent = growth.fit(baskets).freqItemsets
    sets = frequent.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders")).where(F.col("orders") >= needed)
    rules = sets.where("size(items) > 1").select("items", "orders", F.explode("items").alias("consequent"))
    rules = rules.withColumn("others", F.array_remove("items", F.col("consequent")))
    antecedents = sets.select(F.col("items").alias("others"), F.col("orders").alias("with_others"))
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("consequent"), F.col("orders").alias("with_consequent"))
    confidence = F.col("orders") / F.col("with_others")
    return rules.join(antecedents, "others").join(single, "consequent").select(
        F.array_join(F.col("others").cast("array<string>"), ",").alias("antecedent"),
        "consequent",
        "orders",
        confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / F.lit(total))).alias("lift"),
    )
