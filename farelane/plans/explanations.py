"""Explained fares: what each input of the model added to or took from a prediction."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.explaining import ensemble_of, explained, slot_inputs
from farelane.plans.scoring import signature_of
from farelane.plans.trip_reports import requests
from farelane.registry.store import Registry, model_uri
from farelane.sources.tables import DISTANCE, conform

EFFECTS = {"pickup_hour": "hour_effect", "pickup_dow": "weekday_effect", DISTANCE: "distance_effect", "trip_duration": "duration_effect"}


def explain_fare_predictions(spark: SparkSession, base: str, root: str, name: str) -> DataFrame:
    """The Champion's prediction for every ride request, as a base fare plus the effect of each input.

    The base is the same for all requests. An input that the model doesn't test has no effect.
    """
    resolved, model = Registry(spark, root).load(model_uri(name, alias="Champion"))
    rows = conform(requests(spark, base), signature_of(resolved), keep=["request_id"])
    encoded = PipelineModel(model.stages[:3]).transform(rows)
    parts = explained(ensemble_of(model.stages[-1]), "features", slot_inputs(model), list(EFFECTS))
    columns = ["base", *EFFECTS.values(), "prediction"]
    return encoded.select("request_id", parts.alias("parts")).select("request_id", *[F.col("parts")[i].alias(c) for i, c in enumerate(columns)])
