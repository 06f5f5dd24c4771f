"""Sales model: tier encoding, feature rows, hash split, random forest and its scores.

The forest is Spark MLlib's RandomForestRegressor: trees are grown from
distributed per-node histograms, so no partition's rows are gathered in one
place.  The split is a seeded hash of the line id, so it does not depend on
time, partitioning or reruns, and every version of a line lands on one side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.ids import dense_ids
from orderlens.functions.numeric import round_half_even

CALENDAR_FEATURES = ["order_month", "order_quarter", "order_week", "order_year"]
TIER_FEATURE = "stockout_risk_tier_enc"
ALL_FEATURES = [*CALENDAR_FEATURES, TIER_FEATURE]
KEY = ["line_id", "ingested_at"]


def encode_risk_tier(fact: DataFrame) -> DataFrame:
    """Add tier_label ('None' for a missing tier) and its code by ascending label.

    Codes depend only on which labels occur: with all four present, High 0,
    Low 1, Medium 2, None 3.  The code table has one row per label.
    """
    labelled = fact.withColumn("tier_label", F.coalesce(F.col("stockout_risk_tier"), F.lit("None")))
    # At most four labels exist (Low, Medium, High, None), so the code table is tiny.
    codes = dense_ids(labelled, "tier_label", TIER_FEATURE).withColumn(
        TIER_FEATURE, F.col(TIER_FEATURE).cast("int")
    )
    return labelled.join(F.broadcast(codes), "tier_label")


def feature_rows(encoded: DataFrame, features: Sequence[str] = ALL_FEATURES) -> DataFrame:
    """Rows with every calendar feature present; features as doubles, label = row sales.

    The tier derives from sales, so scores using it are optimistic.
    """
    present = encoded.dropna(subset=CALENDAR_FEATURES)
    return present.select(*KEY, *[F.col(c).cast("double").alias(c) for c in features], F.col("sales").alias("label"))


def holdout_flag(line_id: str = "line_id", seed: int = 42, test_every: int = 5) -> F.Column:
    """True for held-out rows: the first 8 hex digits of md5('<line_id>:<seed>') divisible by ``test_every``."""
    digest = F.md5(F.concat(F.col(line_id).cast("string"), F.lit(f":{seed}")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (h % test_every) == 0


def with_holdout(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Add the is_test flag of the seeded hash split."""
    return rows.withColumn("is_test", holdout_flag(seed=seed))


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = 100
    max_depth: int = 8
    seed: int = 42
    max_bins: int = 64
    # Memory for the per-level split statistics: larger means fewer passes per level.
    max_memory_mb: int = 1024
    # Rows that trees are grown from; more training rows than that are merged into about so many blocks.
    max_blocks: int = 250_000


def merged_blocks(rows: DataFrame, features: Sequence[str], blocks: int) -> DataFrame:
    """Training rows merged into about ``blocks`` rows of equal features: their mean label, and their number as weight.

    Features are calendar parts and a tier, so there are few different ones.  The
    gain of a split depends only on the sums of labels on either side, which
    blocks keep, so no row is lost to the forest.  A tree draws blocks instead of
    rows; as rows are dealt to blocks by ``_deal``, a hash, means vary between
    trees as much as before.
    """
    kinds = rows.select(*features).distinct().count()
    block = F.pmod("_deal", F.lit(max(1, blocks // kinds)))
    return rows.groupBy(*features, block.alias("_block")).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))


def fit_forest(
    split_rows: DataFrame, features: Sequence[str] = ALL_FEATURES, settings: ForestSettings | None = None
) -> RandomForestRegressionModel:
    """Fit the regression forest on the training rows (is_test false) with a non-null label.

    Trees keep some 900 bytes for each row they are grown from, so a large table's rows are merged first.
    """
    s = settings or ForestSettings()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train = split_rows.where(~F.col("is_test") & F.col("label").isNotNull())
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        numTrees=s.num_trees,
        maxDepth=s.max_depth,
        maxBins=s.max_bins,
        seed=s.seed,
        featureSubsetStrategy="all",
        maxMemoryInMB=s.max_memory_mb,
        cacheNodeIds=True,
    )
    # Several passes read the rows; keep them instead of recomputing the chain.
    rows = train.select(*features, "label", F.lit(1.0).alias("weight"), F.xxhash64(*KEY).alias("_deal")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        grown_from = merged_blocks(rows, features, s.max_blocks) if rows.count() > s.max_blocks else rows
        return forest.fit(assembler.transform(grown_from).select("features", "label", "weight"))
    finally:
        rows.unpersist()


def predict_holdout(
    model: RandomForestRegressionModel, split_rows: DataFrame, features: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """One row per held-out line: its sales and the forest's prediction."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    test = assembler.transform(split_rows.where(F.col("is_test")))
    return model.transform(test).select(*KEY, F.col("label").alias("sales"), "prediction")


def regression_metrics(scored: DataFrame, label: str = "sales", prediction: str = "prediction") -> DataFrame:
    """MAE and RMSE (half-even, 2 places) and R² (3 places) over the scored rows.

    With a constant label R² is 1 when every error is 0, else 0; with one row it is null.
    """
    e = F.col(label) - F.col(prediction)
    agg = scored.where(F.col(label).isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.abs(e)).alias("_mae"),
        F.avg(e * e).alias("_mse"),
        F.var_pop(label).alias("_var"),
    )
    r2 = (
        F.when(F.col("_n") <= 1, F.lit(None).cast("double"))
        .when(F.col("_var") == 0, F.when(F.col("_mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_mse") / F.col("_var"))
    )
    return agg.select(
        round_half_even("_mae", 2).alias("mae"),
        round_half_even(F.sqrt("_mse"), 2).alias("rmse"),
        round_half_even(r2, 3).alias("r2"),
    )


def feature_importance(model: RandomForestRegressionModel, features: Sequence[str], spark) -> DataFrame:
    """Impurity-based importance per feature (normalised to sum 1), half-even to 4 places."""
    weights = model.featureImportances.toArray().tolist()
    rows = [(name, float(w)) for name, w in zip(features, weights, strict=True)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.select("feature", round_half_even("importance", 4).alias("importance"))
