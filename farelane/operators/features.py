"""Row-level trip features: derive time features, separate the label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.time import duration_minutes, hour, wall_clock, weekday
from farelane.sources.tables import DROPOFF, LABEL, PICKUP

FEATURE_COLUMNS = ("pickup_dow", "pickup_hour", "trip_duration")


def with_time_features(df: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> DataFrame:
    """Append ``pickup_dow``, ``pickup_hour`` and ``trip_duration`` and keep the timestamps."""
    types = {f.name: f.dataType for f in df.schema.fields}
    p = wall_clock(pickup, types[pickup])
    d = wall_clock(dropoff, types[dropoff])
    return df.withColumns(
        {
            "pickup_dow": weekday(p),
            "pickup_hour": hour(p),
            "trip_duration": duration_minutes(p, d),
        }
    )


def pickup_features(df: DataFrame, pickup: str = PICKUP) -> DataFrame:
    """Append ``pickup_dow`` and ``pickup_hour`` and drop the pickup; the dropoff is never read."""
    p = wall_clock(pickup, df.schema[pickup].dataType)
    return df.withColumns({"pickup_dow": weekday(p), "pickup_hour": hour(p)}).drop(pickup)


def trip_features(df: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> DataFrame:
    """Every column but the two timestamps, then ``pickup_dow``, ``pickup_hour``, ``trip_duration``.

    A pure projection: nothing is filtered and the input frame is not
    changed, so applying it twice to the same input gives the same result.
    """
    return with_time_features(df, pickup, dropoff).drop(pickup, dropoff)


def feature_label_projection(df: DataFrame, label: str = LABEL) -> DataFrame:
    """All columns except ``label`` in stored order, then the label as ``label``."""
    if label not in df.columns:
        raise ValueError(f"the table has no label column {label!r}")
    inputs = [F.col(c) for c in df.columns if c != label]
    return df.select(*inputs, F.col(label).alias("label"))
