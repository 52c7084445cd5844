"""Training jobs: set aside unlabeled rows, split, fit, record, publish, alias."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.metrics import regression_metric_columns
from farelane.functions.time import present
from farelane.operators.boosting import RegularisedTrees
from farelane.operators.fare_model import (
    DEFAULT_DEPTH,
    DEFAULT_LEARNING_RATE,
    DEFAULT_SEED,
    DEFAULT_TREES,
    fare_pipeline,
    run_params,
    regularised_pipeline,
)
from farelane.operators.splits import three_way_split
from farelane.operators.stages import model_inputs
from farelane.registry.store import Registry, check_model_name
from farelane.session import checkpoint_dir, join_path, scratch_path, small_table
from farelane.sources.tables import DROPOFF, LABEL, TRIP_SIGNATURE, load_trip_table

TRIP_KEY = ("trip_id", "ingest_ts")
FARE_MODEL = {"trees": DEFAULT_TREES, "depth": DEFAULT_DEPTH, "learning_rate": DEFAULT_LEARNING_RATE}


def labeled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows whose label is neither null nor NaN; the others cannot be trained on."""
    return df.where(present(label))


def split_labeled(
    df: DataFrame,
    label: str = LABEL,
    ratios: tuple[float, float, float] = (0.7, 0.2, 0.1),
    seed: int = DEFAULT_SEED,
    key: tuple[str, ...] | None = TRIP_KEY,
    mode: str = "documented",
) -> DataFrame:
    """Labeled rows with a ``split`` column: test, validation and train, exactly sized."""
    return three_way_split(labeled(df, label), ratios=ratios, seed=seed, key=key, mode=mode)


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly to ``spark.sql.shuffle.partitions`` partitions, as a fit reads them many times."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def kept_rows(train: DataFrame, label: str = LABEL, duration: bool = True) -> Iterator[DataFrame]:
    """What a fit reads of ``train``, spread evenly and kept in memory as long as it is needed."""
    checkpoint_dir(train.sparkSession)
    read = [c for c in TRIP_SIGNATURE.fieldNames() if duration or c != DROPOFF]
    rows = spread(train.select(*read, label)).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def unfitted_model(
    label: str = LABEL,
    trees: int = DEFAULT_TREES,
    depth: int | None = DEFAULT_DEPTH,
    learning_rate: float = DEFAULT_LEARNING_RATE,
    seed: int = DEFAULT_SEED,
    regularised: bool = False,
    duration: bool = True,
    **settings,
) -> Pipeline:
    """Feature stages and the regressor; ``settings`` go to the chosen regressor."""
    pipeline = regularised_pipeline if regularised else fare_pipeline
    return pipeline(label, trees=trees, depth=depth, learning_rate=learning_rate, seed=seed, duration=duration, **settings)


def fit_model(
    train: DataFrame,
    label: str = LABEL,
    trees: int = DEFAULT_TREES,
    depth: int = DEFAULT_DEPTH,
    learning_rate: float = DEFAULT_LEARNING_RATE,
    seed: int = DEFAULT_SEED,
    regularised: bool = False,
    duration: bool = True,
    **settings,
) -> PipelineModel:
    """Fit the feature stages and the regressor on training rows only.

    ``regularised`` chooses the L2-regularised learner; ``settings`` go to the chosen regressor.
    Without ``duration``, the model never reads the dropoff.
    """
    unfitted = unfitted_model(label, trees, depth, learning_rate, seed, regularised, duration, **settings)
    with kept_rows(train, label, duration) as rows:
        return unfitted.fit(rows)


def fit_together(rows: DataFrame, unfitted: list[Pipeline]) -> list[PipelineModel]:
    """Fit fare pipelines over the same rows. If all end in regularised trees, their features are fitted once and the trees grow side by side."""
    learners = [p.getStages()[-1] for p in unfitted]
    if not all(isinstance(learner, RegularisedTrees) for learner in learners):
        return [p.fit(rows) for p in unfitted]
    features = Pipeline(stages=unfitted[0].getStages()[:-1]).fit(rows)
    settings = [json.loads(learner.getOrDefault(learner.settings)) for learner in learners]
    return [PipelineModel([*features.stages, model]) for model in learners[0].fit_each(features.transform(rows), settings)]


def saved_signature(model: PipelineModel, train: DataFrame) -> str:
    """The columns that the model reads, with their types, as JSON."""
    return json.dumps({"inputs": [{"name": f.name, "type": f.dataType.simpleString()} for f in model_inputs(model, train).fields]})


def training_metrics(model: PipelineModel, train: DataFrame, label: str = LABEL) -> dict[str, float]:
    row = model.transform(train).agg(*regression_metric_columns(label, "prediction")).first()
    return {
        "training_mse": float(row["mse"]),
        "training_rmse": float(row["rmse"]),
        "training_mae": float(row["mae"]),
        "training_r2": float(row["r2"]) if row["r2"] is not None else float("nan"),
    }


def save_models(models: list[tuple[PipelineModel, str]]) -> None:
    """Save each model at its path. Every stage is a few tiny jobs that run one after the other, so the models are saved side by side."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(models)) as pool:
        saves = [pool.submit(inheritable_thread_target(spark)(model.write().save), path) for model, path in models]
    for save in saves:
        save.result()


@dataclass
class TrainedRun:
    run_id: str
    experiment: str
    model: PipelineModel
    model_path: str
    params: dict[str, str]
    metrics: dict[str, float]
    signature: str


def tracked_training_run(
    spark: SparkSession,
    registry: Registry,
    train: DataFrame,
    experiment: str,
    label: str = LABEL,
    trees: int = DEFAULT_TREES,
    depth: int = DEFAULT_DEPTH,
    learning_rate: float = DEFAULT_LEARNING_RATE,
    seed: int = DEFAULT_SEED,
    regularised: bool = False,
    **settings,
) -> TrainedRun:
    """Fit on ``train``, save the model, and append one run with params, metrics and signature."""
    chosen = {"trees": trees, "depth": depth, "learning_rate": learning_rate, "regularised": regularised} | settings
    return tracked_training_runs(registry, train, experiment, [chosen], label, seed)[0]


def tracked_training_runs(
    registry: Registry, train: DataFrame, experiment: str, models: list[dict], label: str = LABEL, seed: int = DEFAULT_SEED
) -> list[TrainedRun]:
    """One run for each of ``models``, which holds settings of :func:`fit_model`; all are fitted over the same kept rows."""
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    models = [FARE_MODEL | settings for settings in models]
    duration = models[0].get("duration", True)
    if any(settings.get("duration", True) != duration for settings in models):
        raise ValueError("models that are fitted together read the same columns")
    unfitted = [unfitted_model(label, seed=seed, **settings) for settings in models]
    with kept_rows(train, label, duration) as rows:
        fitted = fit_together(rows, unfitted)
        metrics = [training_metrics(model, rows, label) for model in fitted]
    # All of them read the same columns, which the schema alone tells.
    signature = saved_signature(fitted[0], train.sparkSession.createDataFrame([], train.schema))
    ids = [uuid.uuid4().hex for _ in fitted]
    save_models([(model, registry.model_location(f"models/{run_id}")) for model, run_id in zip(fitted, ids)])
    runs = []
    for run_id, model, found, settings in zip(ids, fitted, metrics, models):
        relative = f"models/{run_id}"
        params = run_params(seed=seed, **settings)
        registry.record_run(run_id, experiment, started, params, found, signature, relative)
        runs.append(TrainedRun(run_id, experiment, model, relative, params, found, signature))
    return runs


@dataclass
class TrainingResult:
    run: TrainedRun
    name: str
    version: int
    unlabeled_rows: int
    split: DataFrame
    quality: DataFrame


def train_and_publish(
    spark: SparkSession,
    trips: DataFrame,
    registry: Registry,
    name: str,
    alias: str | None = "Champion",
    experiment: str = "/fare/training",
    label: str = LABEL,
    trees: int = DEFAULT_TREES,
    depth: int = DEFAULT_DEPTH,
    learning_rate: float = DEFAULT_LEARNING_RATE,
    seed: int = DEFAULT_SEED,
    regularised: bool = False,
    key: tuple[str, ...] | None = TRIP_KEY,
    **settings,
) -> TrainingResult:
    """The whole training job on raw trips.

    Unlabeled rows are counted and set aside; the rest are split 70/20/10;
    the pipeline is fitted on train rows, recorded as a run, published as
    the next version of ``name`` and, when ``alias`` is given, promoted.
    A data-quality report is written beside the run. ``key`` names the columns
    that tell trips apart in the split; None takes the whole row.
    """
    chosen = {"trees": trees, "depth": depth, "learning_rate": learning_rate, "regularised": regularised} | settings
    return train_and_publish_each(trips, registry, name, [(alias, chosen)], experiment, label, seed, key)[0]


def train_and_publish_each(
    trips: DataFrame,
    registry: Registry,
    name: str,
    models: list[tuple[str | None, dict]],
    experiment: str = "/fare/training",
    label: str = LABEL,
    seed: int = DEFAULT_SEED,
    key: tuple[str, ...] | None = TRIP_KEY,
) -> list[TrainingResult]:
    """:func:`train_and_publish` for several models of the same trips, given as alias and settings.

    The trips are checked, split and prepared once, and the models grow side by side. Each becomes a
    version of its own, in the given order, and is the same model as if it were trained alone.
    """
    check_model_name(name)
    from farelane.plans.trip_reports import training_input_checks

    quality = training_input_checks(trips, label)
    found = quality.collect()  # a row for each rule
    split = split_labeled(trips, label, seed=seed, key=key)
    train = split.where(F.col("split") == "train").drop("split")
    runs = tracked_training_runs(registry, train, experiment, [settings for _, settings in models], label, seed)
    out, unlabeled = [], next(r["rows"] for r in found if r["rule"] == "label_missing")
    report = small_table(trips.sparkSession, found, quality.schema)
    for run, (alias, _) in zip(runs, models):
        report.write.mode("overwrite").parquet(join_path(registry.root, "checks", run.run_id))
        _, version, _ = registry.publish(run.run_id, name)
        if alias is not None:
            registry.set_alias(name, alias, version)
        out.append(TrainingResult(run, name, version, unlabeled, split, quality))
    return out


def fresh_root(spark: SparkSession) -> str:
    """A new registry root under the session's shared checkpoint folder."""
    return scratch_path(spark, "registry")


def train_fare_model(
    spark: SparkSession,
    base: str,
    root: str | None = None,
    name: str = "prod.ml.fare",
    trees: int = DEFAULT_TREES,
) -> DataFrame:
    """Train on ``base``'s taxi_trips, publish, alias Champion, and score the test split."""
    from farelane.session import table_path

    trips = load_trip_table(spark, table_path(base, "taxi_trips"))
    registry = Registry(spark, root or fresh_root(spark))
    result = train_and_publish(spark, trips, registry, name, trees=trees)
    test = result.split.where(F.col("split") == "test").drop("split")
    from farelane.plans.scoring import score_rows

    return score_rows(result.run.model, test).select("trip_id", "ingest_ts", "fare_amount", "prediction")
