"""Scoring jobs: conform input to the model signature and add a prediction, map-only."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.functions.metrics import regression_metric_columns
from farelane.registry.store import Registry, ResolvedModel
from farelane.session import small_table
from farelane.sources.tables import TRIP_SIGNATURE, conform

_ROW = "__input_row"


def signature_of(resolved: ResolvedModel) -> StructType:
    """The input columns saved with a version; those of raw trips where none were saved."""
    saved = json.loads(resolved.signature or "[]")
    inputs = saved.get("inputs", []) if isinstance(saved, dict) else saved
    return StructType.fromDDL(", ".join(f"`{c['name']}` {c['type']}" for c in inputs)) if inputs else TRIP_SIGNATURE


def score_rows(model: PipelineModel, df: DataFrame, keep: list[str] | None = None, signature: StructType = TRIP_SIGNATURE) -> DataFrame:
    """Every input row with its columns unchanged (or only ``keep``), plus ``prediction``, which replaces an earlier one.

    The input row rides through the pipeline as one struct column, so the
    stages see only the signature columns and nothing is shuffled: the plan
    is a scan and projections.
    """
    cols = [c for c in (keep if keep is not None else df.columns) if c != "prediction"]
    carried = df.withColumn(_ROW, F.struct(*[F.col(f"`{c}`") for c in cols]))
    model_input = conform(carried, signature, keep=[_ROW])
    return model.transform(model_input).select(*[F.col(f"{_ROW}.`{c}`") for c in cols], F.col("prediction").cast("double").alias("prediction"))


def score_by_uri(registry: Registry, uri: str, df: DataFrame, keep: list[str] | None = None) -> tuple[ResolvedModel, DataFrame]:
    """Resolve ``uri`` once, before any row is scored, then score ``df`` with that version."""
    resolved, model = registry.load(uri)
    return resolved, score_rows(model, df, keep, signature_of(resolved))


def compare_predictions(
    registry: Registry,
    refs: list[str],
    rows: DataFrame,
    label: str = "fare_amount",
) -> DataFrame:
    """Score the same rows with several model URIs and report metrics per URI.

    Every reference is resolved before any scoring starts. Each model adds a
    prediction to the same rows, and one aggregate over them gives all metrics.
    """
    resolved = [registry.load(r) for r in refs]
    scored = rows
    for i, (res, model) in enumerate(resolved):
        scored = score_rows(model, scored, signature=signature_of(res)).withColumnRenamed("prediction", f"__prediction_{i}")
    metrics = [F.struct(*regression_metric_columns(label, f"__prediction_{i}")).alias(f"m{i}") for i in range(len(refs))]
    found = scored.agg(*metrics).first() if refs else []
    out = [(ref, res.name, res.version, m["rows"], m["mse"], m["rmse"], m["mae"], m["r2"]) for ref, (res, _), m in zip(refs, resolved, found)]
    return small_table(
        rows.sparkSession,
        out,
        "model_ref string, name string, version bigint, rows bigint, mse double, rmse double, mae double, r2 double",
    )
