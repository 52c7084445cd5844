"""Retraining: several settings fitted together, the best one published, and promoted if it beats the Champion."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.metrics import regression_metric_columns
from farelane.operators.boosting import RegularisedTrees
from farelane.operators.fare_model import DEFAULT_SEED, feature_stages, growth_settings, run_params
from farelane.plans.scoring import score_by_uri
from farelane.plans.training import TRIP_KEY, saved_signature, split_labeled, spread
from farelane.registry.store import Registry, RegistryError, check_model_name, model_uri
from farelane.session import checkpoint_dir
from farelane.sources.tables import LABEL, TRIP_SIGNATURE

SETTINGS = ("trees", "depth", "learning_rate", "leaves", "lam", "gamma", "directions")
RESULT = (
    "setting int, params map<string,string>, validation_rows bigint, validation_rmse double, "
    "version bigint, test_rmse double, champion_rmse double, promoted boolean"
)


def champion_error(registry: Registry, name: str, alias: str, rows: DataFrame, label: str = LABEL) -> float | None:
    """RMSE of the version that the alias names now; None where it names none."""
    try:
        _, scored = score_by_uri(registry, model_uri(name, alias=alias), rows)
    except RegistryError as e:
        if e.code in ("unknown_name", "unknown_alias", "alias_removed"):
            return None
        raise
    return scored.agg(*regression_metric_columns(label, "prediction")).first()["rmse"]


def retrain_and_promote(
    trips: DataFrame,
    registry: Registry,
    name: str,
    settings: list[dict],
    alias: str = "Champion",
    experiment: str = "/fare/retraining",
    label: str = LABEL,
    seed: int = DEFAULT_SEED,
    key: tuple[str, ...] | None = TRIP_KEY,
) -> DataFrame:
    """One row for each of ``settings``, with its validation error and what became of it.

    All models grow together over the same training rows. The one with the lowest
    validation error becomes the next version of ``name``; ties go to the earlier setting.
    The alias moves to it only if it has the lower test error, or names no version yet.
    Each setting leaves a run; only the best one's model is saved.
    """
    check_model_name(name)
    if not settings:
        raise ValueError("no settings to train with")
    for s in settings:
        if unknown := set(s) - set(SETTINGS):
            raise ValueError(f"not a setting that can be chosen: {', '.join(sorted(unknown))}")
    growth = [growth_settings(**s) for s in settings]
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    checkpoint_dir(trips.sparkSession)

    split = split_labeled(trips, label, seed=seed, key=key)
    rows = spread(split.select(*TRIP_SIGNATURE.fieldNames(), label, "split")).persist()
    try:
        train = rows.where("split = 'train'")
        features = Pipeline(stages=feature_stages()).fit(train)
        models = RegularisedTrees(labelCol=label).fit_each(features.transform(train), growth)
        scored = features.transform(rows)
        for i, m in enumerate(models):
            scored = m.copy({m.predictionCol: f"prediction_{i}"}).transform(scored)
        metrics = [F.struct(*regression_metric_columns(label, f"prediction_{i}")).alias(f"m{i}") for i in range(len(models))]
        found = {r["split"]: r for r in scored.groupBy("split").agg(*metrics).collect()}
        pipelines = [PipelineModel([*features.stages, m]) for m in models]
        signature = saved_signature(pipelines[0], train)
    finally:
        rows.unpersist()
    error = lambda part, i: found[part][f"m{i}"]["rmse"] if part in found else float("inf")
    best = min(range(len(models)), key=lambda i: error("validation", i))
    champion = champion_error(registry, name, alias, split.where("split = 'test'"), label)

    for i, g in enumerate(growth):
        run_id, m = uuid.uuid4().hex, found["train"][f"m{i}"]
        values = {f"training_{k}": float(m[k]) for k in ("mse", "rmse", "mae", "r2") if m[k] is not None} | {"validation_rmse": error("validation", i)}
        extra = {k: v for k, v in g.items() if k not in ("rounds", "depth", "eta", "max_bins")}
        params = run_params(g["rounds"], g["depth"], g["eta"], seed, True, **extra)
        path = f"models/{run_id}" if i == best else None
        if path:
            published = run_id
            pipelines[i].write().save(registry.model_location(path))
        registry.record_run(run_id, experiment, started, params, values, signature, path)
    _, version, _ = registry.publish(published, name)
    promoted = champion is None or error("test", best) < champion
    if promoted:
        registry.set_alias(name, alias, version)

    out = []
    for i, s in enumerate(settings):
        row = (i + 1, {k: str(v) for k, v in s.items()}, found["validation"][f"m{i}"]["rows"] if "validation" in found else 0, error("validation", i))
        out.append((*row, version, error("test", best), champion, promoted) if i == best else (*row, None, None, None, False))
    return trips.sparkSession.createDataFrame(out, RESULT)
