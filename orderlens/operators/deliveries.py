"""Deliveries against their promised dates, and the chance that a new order will be late."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.scalars import scalar_columns
from orderlens.operators.ml import with_holdout
from orderlens.session import checkpoint_root

ORDER_TIME_FEATURES = ["market", "ship_mode", "product_type", "promised_days", "mode_and_days", "order_weekday"]


def with_promised_delay(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add promised_date, delivered_at, promise_delay_days and is_late_delivery to lines with unique ids.

    The delay counts calendar days after the promised one.  An unknown delay
    counts as on time.  Repeated delivery records count once.
    """
    records = deliveries.select("line_id", "promised_date", "delivered_at").dropDuplicates(["line_id"])
    delay = F.date_diff(F.to_date("delivered_at"), F.col("promised_date"))
    return (
        lines.join(records, "line_id", "left")
        .withColumn("promise_delay_days", delay)
        .withColumn("is_late_delivery", F.when(F.col("promise_delay_days") > 0, 1).otherwise(0))
    )


def late_probabilities(delivered: DataFrame) -> DataFrame:
    """Chance of missing the promised date for the held-out lines, learnt from the others.

    Only what is known when the order is placed is used.  Feature values are
    hashed, so new markets or products need no new model.
    """
    promised_days = F.date_diff(F.col("promised_date"), F.to_date("order_date")).cast("string")
    rows = with_holdout(delivered.where("promise_delay_days is not null")).select(
        "line_id",
        "is_test",
        "is_late_delivery",
        "market",
        "ship_mode",
        "product_type",
        promised_days.alias("promised_days"),
        F.concat_ws("/", "ship_mode", promised_days).alias("mode_and_days"),
        F.weekday("order_date").cast("string").alias("order_weekday"),
    )
    hasher = FeatureHasher(inputCols=ORDER_TIME_FEATURES, outputCol="features", numFeatures=4096)
    regression = LogisticRegression(labelCol="is_late_delivery", regParam=0.001, maxIter=50)
    # A fitted model's summary holds the session, which cannot be sent to tasks once a job was observed; a stored model has none.
    stored = f"{checkpoint_root(rows.sparkSession)}/late-deliveries-{uuid.uuid4()}"
    regression.fit(hasher.transform(rows.where("not is_test"))).save(stored)
    scored = LogisticRegressionModel.load(stored).transform(hasher.transform(rows.where("is_test")))
    return scored.select("line_id", "is_late_delivery", vector_to_array("probability")[1].alias("late_probability"))


def undelivered_shares(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Share of lines still undelivered after each number of days, per carrier and shipping mode.

    Lines not delivered yet count as undelivered up to the latest delivery of the
    table and as unknown after it (the Kaplan-Meier estimate), so recent orders do
    not make deliveries look faster than they are.  ``lines`` has one version per
    line.  Lines in one table only, without an order time or delivered before
    they were ordered are left out.
    """
    records = deliveries.select("line_id", "carrier", F.to_date("delivered_at").alias("delivered")).dropDuplicates(["line_id"])
    latest = scalar_columns(deliveries.agg(F.max(F.to_date("delivered_at")).alias("latest")))["latest"]
    days = F.date_diff(F.coalesce("delivered", latest), F.to_date("order_date"))
    timed = lines.join(records, "line_id").select("carrier", "ship_mode", days.alias("days"), F.col("delivered").isNotNull().alias("delivered"))
    counted = timed.where("days >= 0").groupBy("carrier", "ship_mode", "days").agg(
        F.count("*").alias("lines"), F.count_if("delivered").alias("delivered_lines")
    )
    # One row per group and day: bounded by the calendar.
    group = Window.partitionBy("carrier", "ship_mode")
    at_risk = F.sum("lines").over(group.orderBy(F.desc("days")))
    left = 1 - F.col("delivered_lines") / F.col("at_risk_lines")
    curve = counted.withColumn("at_risk_lines", at_risk).where("delivered_lines > 0")
    return curve.select(
        "carrier", "ship_mode", "days", "at_risk_lines", "delivered_lines", F.product(left).over(group.orderBy("days")).alias("undelivered_share")
    )
