"""Fare ranges around predictions, as wide as the model's errors on trips that it didn't learn from."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.ranks import kth_smallest
from farelane.plans.model_jobs import score_ride_requests, split_rows
from farelane.plans.scoring import score_by_uri
from farelane.registry.store import Registry, model_uri
from farelane.session import scratch_path
from farelane.sources.tables import LABEL


def error_margin(scored: DataFrame, coverage: float, label: str = LABEL) -> float:
    """The error that a share ``coverage`` of new trips stays within, from labelled rows and their predictions.

    This is the split-conformal bound: of ``m`` errors the one at place ``ceil(coverage * (m + 1))``.
    """
    share = Fraction(str(coverage))
    if not 0 < share < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not {coverage}")
    spark, path = scored.sparkSession, scratch_path(scored.sparkSession, "errors")  # read several times below
    scored.select(F.abs(F.col("prediction") - F.col(label)).alias("error")).write.parquet(path)
    errors = spark.read.parquet(path)
    rows = errors.count()
    place = math.ceil(share * (rows + 1))
    if place > rows:
        raise ValueError(f"{rows} rows are too few for a coverage of {coverage}")
    return kth_smallest(errors, "error", place)


def request_fare_ranges(spark: SparkSession, base: str, root: str, name: str, coverage: float = 0.9) -> DataFrame:
    """A fare range for every ride request from the Champion of ``name``, with its margin learned on the validation split."""
    _, scored = score_by_uri(Registry(spark, root), model_uri(name, alias="Champion"), split_rows(spark, base, "validation"), keep=[LABEL])
    margin = error_margin(scored, coverage)
    fare = F.col("prediction")
    return score_ride_requests(spark, base, root, name).select("request_id", "prediction", (fare - margin).alias("lower"), (fare + margin).alias("upper"))
