"""Trip duration, estimated from what is known at pickup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.fare_model import DEFAULT_TREES
from farelane.operators.features import with_time_features
from farelane.plans.scoring import score_by_uri
from farelane.plans.training import TRIP_KEY, fresh_root, train_and_publish
from farelane.plans.trip_reports import trips
from farelane.registry.store import Registry, model_uri
from farelane.sources.tables import DROPOFF, LABEL

DURATION = "trip_duration"


def with_usable_duration(df: DataFrame, most: float = 1440.0) -> DataFrame:
    """Add the duration in minutes, null where it is negative or above ``most``; such rows can't be learned from."""
    timed = with_time_features(df).drop("pickup_dow", "pickup_hour")
    return timed.withColumn(DURATION, F.when(F.col(DURATION).between(0, most), F.col(DURATION)))


def train_duration_model(
    spark: SparkSession, base: str, root: str | None = None, name: str = "prod.ml.duration", trees: int = DEFAULT_TREES, most: float = 1440.0
) -> DataFrame:
    """Train and publish a model of trip duration, load it back, and estimate the durations of the test trips.

    It reads the pickup and the distance only. Rows without a usable duration are set aside; the
    quality report beside the run counts them as ``label_missing``.
    """
    registry = Registry(spark, root or fresh_root(spark))
    timed = with_usable_duration(trips(spark, base), most)
    result = train_and_publish(spark, timed, registry, name, experiment="/duration/training", label=DURATION, trees=trees, duration=False)
    test = result.split.where("split = 'test'").drop("split", LABEL, DROPOFF)
    _, scored = score_by_uri(registry, model_uri(name, version=result.version), test, keep=[*TRIP_KEY, DURATION])
    return scored
