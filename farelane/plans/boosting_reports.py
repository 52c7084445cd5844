"""Regularised boosting over the trip features: histogram, first split, rounds and metrics.

Features by index: 0 pickup_hour, 1 pickup_dow, 2 trip_distance,
3 trip_duration, raw, with null or NaN as missing. Training rows are the
trips whose fare is neither null nor NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.metrics import regression_metric_columns
from farelane.functions.time import present
from farelane.operators.boosting import BoostedModel, RegularisedBoosting, gradient_histogram
from farelane.operators.features import with_time_features
from farelane.plans.trip_reports import KEY, trips
from farelane.sources.tables import LABEL

BOOSTING_FEATURES = ["pickup_hour", "pickup_dow", "trip_distance", "trip_duration"]


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    return with_time_features(trips(spark, base)).where(present(LABEL))


def fit_stumps(rows: DataFrame, rounds: int = 3, **kw) -> BoostedModel:
    """Depth-1 trees, eta 0.3, lambda 1, gamma 0, exact thresholds."""
    return RegularisedBoosting(BOOSTING_FEATURES, LABEL, rounds=rounds, depth=kw.pop("depth", 1), **kw).fit(rows)


def regularised_boosting(spark: SparkSession, base: str, rounds: int = 3) -> DataFrame:
    """Each training trip's prediction after ``rounds`` regularised stumps."""
    rows = training_rows(spark, base)
    model = fit_stumps(rows, rounds)
    return model.transform(rows).select(*KEY, "prediction")


def boosting_root_split(spark: SparkSession, base: str) -> DataFrame:
    """The first split of the first tree with its score and the values its leaves add."""
    rows = training_rows(spark, base)
    model = fit_stumps(rows, 1)
    tree = model.trees[0]
    if 0 not in tree.nodes:
        row = (model.base_score, None, None, None, None, tree.leaves[0], tree.leaves[0])
    else:
        s = tree.nodes[0]
        row = (model.base_score, BOOSTING_FEATURES[s.feature], s.threshold, s.missing_left, s.score, tree.leaves[s.left], tree.leaves[s.right])
    return spark.createDataFrame(
        [row],
        "base_score double, feature string, threshold double, missing_left boolean, score double, left_value double, right_value double",
    )


def boosting_root_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Per feature and distinct value (null = missing): sum of g = mean(y) - y and row count."""
    rows = training_rows(spark, base)
    mean = rows.agg(F.avg(LABEL)).first()[0]
    cols = [F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias(f"__f{i}") for i, f in enumerate(BOOSTING_FEATURES)]
    data = rows.select(*cols, (F.lit(mean) - F.col(LABEL)).alias("__g"), F.lit(0).alias("__node"))
    hist = gradient_histogram(data, len(BOOSTING_FEATURES))
    name = F.element_at(F.array(*[F.lit(f) for f in BOOSTING_FEATURES]), F.col("feature") + 1)
    return hist.select(name.alias("feature"), "value", F.col("G").alias("grad_sum"), F.col("H").alias("rows"))


def boosting_rounds_trace(spark: SparkSession, base: str, rounds: int = 10) -> DataFrame:
    """Training RMSE after 0 .. ``rounds`` rounds, all computed in one aggregate pass."""
    rows = training_rows(spark, base)
    model = fit_stumps(rows, rounds)
    y = F.col(LABEL)
    aggs = [F.sqrt(F.avg(F.pow(model.prediction(r) - y, 2))).alias(f"r{r}") for r in range(rounds + 1)]
    stack = ", ".join(f"{r}, r{r}" for r in range(rounds + 1))
    return rows.agg(*aggs).selectExpr(f"stack({rounds + 1}, {stack}) as (round, rmse)").select(F.col("round").cast("int"), "rmse")


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """rows, mse, rmse, mae and r2 of three regularised rounds on their own training rows."""
    rows = training_rows(spark, base)
    model = fit_stumps(rows, 3)
    return model.transform(rows).agg(*regression_metric_columns(LABEL, "prediction"))
