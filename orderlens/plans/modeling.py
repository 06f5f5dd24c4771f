"""Sales-model jobs: encoding, feature rows, split, forest predictions, scores and importances.

One fitted forest per (application, source files, feature set) is kept and
shared by the prediction, metric and importance outputs, so they describe the
same model.  New or changed files get a new forest.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import ml
from orderlens.plans.flows import fact_rows
from orderlens.sources.order_lines import source_version

_FITTED: dict[tuple, RandomForestRegressionModel] = {}


def risk_tier_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer class of each fact row's risk tier (missing tier is its own class)."""
    enc = ml.encode_risk_tier(fact_rows(spark, data_dir))
    return enc.select(*ml.KEY, "tier_label", ml.TIER_FEATURE)


def sales_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows: calendar parts and tier code as features, line sales as label."""
    return ml.feature_rows(ml.encode_risk_tier(fact_rows(spark, data_dir)))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 80/20 train/test flag from a seeded hash of the line id."""
    return ml.with_holdout(sales_feature_matrix(spark, data_dir)).select(*ml.KEY, "is_test")


def split_rows(fact: DataFrame, features=ml.ALL_FEATURES) -> DataFrame:
    """Model rows with the train/test flag, for the given features."""
    return ml.with_holdout(ml.feature_rows(ml.encode_risk_tier(fact), features))


def sales_forest(
    spark: SparkSession, data_dir: str, features=ml.ALL_FEATURES, settings: ml.ForestSettings | None = None,
    fact: DataFrame | None = None,
) -> tuple[RandomForestRegressionModel, DataFrame]:
    """The fitted forest for this source and feature set, and the split rows it was fitted on.

    ``fact`` saves building the fact rows when the caller has those of this source.
    """
    settings = settings or ml.ForestSettings()
    key = (spark.sparkContext.applicationId, source_version(spark, data_dir), tuple(features), settings)
    rows = split_rows(fact if fact is not None else fact_rows(spark, data_dir), features)
    model = _FITTED.get(key)
    if model is None:
        model = ml.fit_forest(rows, features, settings)
        _FITTED[key] = model
    return model, rows


def random_forest_sales_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the 100-tree sales forest."""
    model, rows = sales_forest(spark, data_dir)
    return ml.predict_holdout(model, rows)


def forest_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAE, RMSE and R squared of the sales forest."""
    model, rows = sales_forest(spark, data_dir)
    return ml.regression_metrics(ml.predict_holdout(model, rows))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of each feature in the sales forest."""
    model, _ = sales_forest(spark, data_dir)
    return ml.feature_importance(model, ml.ALL_FEATURES, spark)


def forest_without_tier_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores of the forest trained on calendar features only (no sales-derived tier)."""
    model, rows = sales_forest(spark, data_dir, ml.CALENDAR_FEATURES)
    return ml.regression_metrics(ml.predict_holdout(model, rows, ml.CALENDAR_FEATURES))
