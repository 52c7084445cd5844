"""Jobs that fit, publish and apply the fare model.

Training jobs take the table folder and a registry root; scoring jobs take
the root and a model URI (``models:/<name>/<version>`` or
``models:/<name>@<alias>``), resolve it once before any row is read, and
score with a map-only plan. Held-out rows are always recomputed with the
same seeded split, so every job sees the same test rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.metrics import regression_metric_columns
from farelane.functions.time import present
from farelane.operators.fare_model import DEFAULT_SEED, DEFAULT_TREES
from farelane.operators.features import with_time_features
from farelane.operators.rearranging import rearranged
from farelane.operators.splits import three_way_split
from farelane.plans.scoring import compare_predictions, score_by_uri, score_rows
from farelane.plans.training import (
    TRIP_KEY,
    fit_model,
    fresh_root,
    labeled,
    split_labeled,
    tracked_training_run as _tracked_run,
    train_and_publish,
)
from farelane.plans.trip_reports import requests, trips
from farelane.registry.store import Registry, check_model_name, model_uri
from farelane.session import scratch_path, table_path
from farelane.sources.tables import DISTANCE, LABEL, scan

KEY = list(TRIP_KEY)


def split_rows(spark: SparkSession, base: str, which: str) -> DataFrame:
    """Labeled trips of one split of the documented 70/20/10 split, seed 42."""
    return split_labeled(trips(spark, base)).where(F.col("split") == which).drop("split")


# -- fitting -------------------------------------------------------------------
def fit_fare_model(spark: SparkSession, base: str, trees: int = DEFAULT_TREES) -> DataFrame:
    """Fit features and regressor on train rows; predict the validation split."""
    s = split_labeled(trips(spark, base))
    model = fit_model(s.where(F.col("split") == "train").drop("split"), trees=trees)
    val = s.where(F.col("split") == "validation").drop("split")
    return score_rows(model, val, keep=KEY + [LABEL]).select(*KEY, LABEL, "prediction")


def gbt_regression(spark: SparkSession, base: str, trees: int = DEFAULT_TREES) -> DataFrame:
    """Boosted trees with the fare model's defaults, fitted on train rows; predict the test split."""
    s = split_labeled(trips(spark, base))
    model = fit_model(s.where(F.col("split") == "train").drop("split"), trees=trees)
    test = s.where(F.col("split") == "test").drop("split")
    return score_rows(model, test, keep=KEY + [LABEL]).select(*KEY, LABEL, "prediction")


def tracked_training_run(
    spark: SparkSession, base: str, root: str | None = None, experiment: str = "/fare/training", trees: int = DEFAULT_TREES
) -> DataFrame:
    """Fit on the train split inside ``experiment`` and return the run record that was appended."""
    registry = Registry(spark, root or fresh_root(spark))
    run = _tracked_run(spark, registry, split_rows(spark, base, "train"), experiment, trees=trees)
    return registry.runs().where(F.col("run_id") == run.run_id).select(
        "run_id", "experiment", "params", "metrics", "signature", F.lit(registry.model_location(run.model_path)).alias("model_path")
    )


def score_reloaded_model(spark: SparkSession, base: str, trees: int = DEFAULT_TREES) -> DataFrame:
    """Test-split predictions of the in-memory model beside those of the same model saved and reloaded.

    The model is reloaded through a separate session. Both models score the
    same rows in one pass, so repeated test rows stay separate rows and no
    join can pair copies with each other.
    """
    s = split_labeled(trips(spark, base))
    model = fit_model(s.where(F.col("split") == "train").drop("split"), trees=trees)
    path = scratch_path(spark, "model")
    model.write().save(path)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(path)
    test = s.where(F.col("split") == "test").drop("split")
    first = score_rows(model, test).withColumnRenamed("prediction", "prediction_in_memory")
    both = score_rows(reloaded, first, keep=[*KEY, "prediction_in_memory"])
    return both.select(*KEY, F.col("prediction_in_memory").alias("prediction"), F.col("prediction").alias("prediction_reloaded"))


def publish_and_score_version(
    spark: SparkSession, base: str, root: str | None = None, name: str = "prod.ml.fare", trees: int = DEFAULT_TREES
) -> DataFrame:
    """Train, publish as the next version of ``name``, reload by name and number, score the test split."""
    check_model_name(name)
    registry = Registry(spark, root or fresh_root(spark))
    result = train_and_publish(spark, trips(spark, base), registry, name, alias=None, trees=trees)
    test = result.split.where(F.col("split") == "test").drop("split")
    resolved, scored = score_by_uri(registry, model_uri(name, version=result.version), test, keep=KEY)
    return scored.select(F.lit(resolved.name).alias("name"), F.lit(resolved.version).cast("long").alias("version"), *KEY, "prediction")


# -- scoring -------------------------------------------------------------------
def score_holdout(spark: SparkSession, base: str, root: str, uri: str) -> DataFrame:
    """The test split scored with one published version, keeping key and label."""
    registry = Registry(spark, root)
    _, scored = score_by_uri(registry, uri, split_rows(spark, base, "test"), keep=KEY + [LABEL])
    return scored


def score_full_table(spark: SparkSession, base: str, root: str, uri: str) -> DataFrame:
    """Every taxi_trips row, unlabeled ones included, with all its columns plus ``prediction``."""
    _, scored = score_by_uri(Registry(spark, root), uri, trips(spark, base))
    return scored


def score_champion_full_table(spark: SparkSession, base: str, root: str, name: str, out: str | None = None) -> DataFrame:
    """Score every trip with the version Champion names now, write the predictions, return the written table."""
    registry = Registry(spark, root)
    _, scored = score_by_uri(registry, model_uri(name, alias="Champion"), trips(spark, base))
    target = out or scratch_path(spark, "champion-scores")
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def score_by_alias(spark: SparkSession, base: str, root: str, uri: str) -> DataFrame:
    """Every trip scored with the version the alias names when the job is planned."""
    resolved, scored = score_by_uri(Registry(spark, root), uri, trips(spark, base), keep=KEY)
    return scored.select(*KEY, F.lit(resolved.version).cast("long").alias("version"), "prediction")


def score_ride_requests(spark: SparkSession, base: str, root: str, name: str) -> DataFrame:
    """Fare predictions for every ride request with the Champion version of ``name``."""
    _, scored = score_by_uri(Registry(spark, root), model_uri(name, alias="Champion"), requests(spark, base), keep=["request_id"])
    return scored


def score_by_saved_signature(
    spark: SparkSession, base: str, path: str | None = None, fmt: str = "parquet", root: str | None = None, name: str = "prod.ml.fare", trees: int = DEFAULT_TREES
) -> DataFrame:
    """Score the requests at ``path`` with two new versions, the second of which does without the trip duration.

    Each version reads the columns of its own signature; a missing one fails before any row is scored.
    """
    registry = Registry(spark, root or fresh_root(spark))
    first = train_and_publish(spark, trips(spark, base), registry, name, trees=trees, regularised=True)
    train = first.split.where("split = 'train'").drop("split")
    second = _tracked_run(spark, registry, train, "/fare/training", trees=trees, regularised=True, duration=False)
    _, version, _ = registry.publish(second.run_id, name)
    rows = scan(spark, path or table_path(base, "ride_requests"), fmt)
    scored = [score_by_uri(registry, model_uri(name, version=v), rows, keep=["request_id"])[1].withColumn("version", F.lit(v).cast("long")) for v in (first.version, version)]
    return scored[0].unionByName(scored[1]).select("request_id", "version", "prediction")


IMPORTANCE_INPUTS = ("pickup_hour", "pickup_dow", DISTANCE, "trip_duration")


def feature_importance(spark: SparkSession, base: str, root: str, uri: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """How much the test error of a version grows when one input's values are rearranged among the trips."""
    _, model = Registry(spark, root).load(uri)
    derived, rest = model.stages[0], PipelineModel(model.stages[1:])
    path = scratch_path(spark, "test-inputs")  # read several times below
    derived.transform(split_rows(spark, base, "test")).select(*KEY, *IMPORTANCE_INPUTS, LABEL).write.parquet(path)
    rows = rearranged(spark.read.parquet(path), list(IMPORTANCE_INPUTS), seed)
    # Every row once as it is, and once for each input with that one taken from another row.
    variant = F.explode(F.array(*[F.lit(c) for c in ("", *IMPORTANCE_INPUTS)]))
    inputs = [F.when(F.col("feature") == c, F.col("other")[c]).otherwise(F.col(c)).alias(c) for c in IMPORTANCE_INPUTS]
    scored = rest.transform(rows.select("*", variant.alias("feature")).select("feature", LABEL, *inputs))
    errors = {r["feature"]: r for r in scored.groupBy("feature").agg(*regression_metric_columns(LABEL, "prediction")).collect()}
    out = [(c, r["rows"], errors[""]["rmse"], r["rmse"], r["rmse"] - errors[""]["rmse"]) for c, r in errors.items() if c]
    return spark.createDataFrame(out, "feature string, rows bigint, rmse double, shuffled_rmse double, increase double")


def compare_models(spark: SparkSession, base: str, root: str, refs: list[str]) -> DataFrame:
    """Regression metrics per model reference over the same labeled test rows."""
    return compare_predictions(Registry(spark, root), refs, split_rows(spark, base, "test"))


def compare_candidate_with_champion(
    spark: SparkSession, base: str, root: str, production: str, candidate: str, candidate_version: int
) -> DataFrame:
    """One row of test metrics for the production Champion and one for the candidate version."""
    refs = [model_uri(production, alias="Champion"), model_uri(candidate, version=candidate_version)]
    m = compare_models(spark, base, root, refs)
    role = F.when(F.col("model_ref") == refs[0], F.lit("champion")).otherwise(F.lit("candidate"))
    return m.select(role.alias("role"), "name", "version", "rows", "mse", "rmse", "mae", "r2")


def metrics_all_versions(spark: SparkSession, base: str, root: str, name: str) -> DataFrame:
    """Test metrics for every READY version of ``name``, in version order."""
    registry = Registry(spark, root)
    ready = [
        r["version"]
        for r in registry.versions()
        .where((F.col("name") == name) & (F.col("status") == "READY"))
        .select("version")
        .distinct()
        .orderBy("version")
        .collect()
    ]
    m = compare_models(spark, base, root, [model_uri(name, version=v) for v in ready])
    return m.select("version", "rows", "mse", "rmse", "mae", "r2")


def prediction_diff_between_versions(spark: SparkSession, base: str, root: str, name: str, a: int, b: int) -> DataFrame:
    """Per test trip: predictions of versions ``a`` and ``b`` and their difference, from one scan."""
    registry = Registry(spark, root)
    _, first = score_by_uri(registry, model_uri(name, version=a), split_rows(spark, base, "test"))
    _, both = score_by_uri(registry, model_uri(name, version=b), first.withColumnRenamed("prediction", "prediction_a"))
    both = both.withColumnRenamed("prediction", "prediction_b")
    return both.select(*KEY, "prediction_a", "prediction_b", (F.col("prediction_b") - F.col("prediction_a")).alias("diff"))


def _scored_split(spark: SparkSession, base: str, root: str, uri: str, which: str) -> DataFrame:
    _, scored = score_by_uri(Registry(spark, root), uri, split_rows(spark, base, which))
    return scored


def validation_metrics(spark: SparkSession, base: str, root: str, uri: str) -> DataFrame:
    """Metrics of one version on the validation and the test split."""
    held_out = split_labeled(trips(spark, base)).where(F.col("split") != "train")
    _, scored = score_by_uri(Registry(spark, root), uri, held_out)
    return scored.groupBy("split").agg(*regression_metric_columns(LABEL, "prediction"))


def residuals_by_hour(spark: SparkSession, base: str, root: str, uri: str) -> DataFrame:
    """Test-split error per pickup hour (null pickups as their own group)."""
    scored = with_time_features(_scored_split(spark, base, root, uri, "test"))
    e = F.col("prediction") - F.col(LABEL)
    return scored.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e).alias("mean_error"), F.sqrt(F.avg(e * e)).alias("rmse")
    )


def residuals_by_pickup_zip(spark: SparkSession, base: str, root: str, uri: str) -> DataFrame:
    """Test-split error per pickup zone; sums and counts combine map-side, so the hot zone is cheap."""
    scored = _scored_split(spark, base, root, uri, "test")
    e = F.col("prediction") - F.col(LABEL)
    return scored.groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e).alias("mean_error"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def residuals_by_distance_bin(spark: SparkSession, base: str, root: str, uri: str, bins: int = 256) -> DataFrame:
    """Test-split error per trip-distance bin, cut at the quantile edges of all trips; missing distances form a group."""
    distance = F.when(present("trip_distance"), F.col("trip_distance"))
    shares = [k / bins for k in range(1, bins)]
    edges = F.lit(trips(spark, base).agg(F.percentile_approx(distance, shares, 10_000)).first()[0] or []).cast("array<double>")
    number = F.when(distance.isNotNull(), F.size(F.filter(edges, lambda e: e < distance)))
    e = F.col("prediction") - F.col(LABEL)
    errors = _scored_split(spark, base, root, uri, "test").groupBy(number.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e).alias("mean_error"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")
    )
    lower, upper = F.get(edges, F.col("bin") - 1), F.get(edges, F.col("bin"))
    return errors.select("bin", lower.alias("lower"), upper.alias("upper"), "rows", "mean_error", "mae", "rmse")


def holdout_predictions(trips_df: DataFrame, trees: int = 20, key: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Split any trips frame 70/20/10 on ``key``, fit on train, and predict each test trip's fare."""
    s = three_way_split(trips_df, key=key)
    model = fit_model(labeled(s.where(F.col("split") == "train").drop("split")), trees=trees)
    test = s.where(F.col("split") == "test").drop("split")
    return score_rows(model, test, keep=[*key, LABEL]).select(*key, LABEL, "prediction")
