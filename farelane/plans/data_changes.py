"""Fingerprints of training data, kept with a run to tell later what has changed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from farelane.plans.training import fresh_root
from farelane.plans.trip_reports import latest_deliveries, trips
from farelane.registry.store import Registry
from farelane.session import join_path
from farelane.sources.tables import PICKUP

ARRIVAL = "ingest_ts"


def hour_fingerprints(rows: DataFrame, leave_out: tuple[str, ...] = (ARRIVAL,)) -> DataFrame:
    """``pickup_hour_start``, ``rows`` and a ``fingerprint`` of all rows of that hour; null pickups form one group.

    Row hashes are summed, so the order of rows and files does not matter, and rows combine
    before the shuffle. Null, NaN and zero are told apart; 0.0 and -0.0 are not.
    """
    values = []
    for f in rows.schema.fields:
        if f.name not in leave_out:
            c = F.col(f"`{f.name}`")
            values += [c.isNull(), c + 0.0 if isinstance(f.dataType, (DoubleType, FloatType)) else c]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    p = F.col(PICKUP)
    hour = F.make_timestamp_ntz(F.year(p), F.month(p), F.day(p), F.hour(p), F.lit(0), F.lit(0))
    groups = rows.groupBy(hour.alias("pickup_hour_start"))
    return groups.agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", F.count(F.lit(1)), *sums).alias("fingerprint"))


def fingerprints_path(registry: Registry, run_id: str) -> str:
    return join_path(registry.root, "fingerprints", run_id)


def changes_since(registry: Registry, run_id: str, rows: DataFrame) -> DataFrame:
    """Each pickup hour then and now, from the fingerprints stored with the run; the old rows are not read."""
    then = registry.spark.read.parquet(fingerprints_path(registry, run_id))
    then = then.select(F.col("pickup_hour_start").alias("hour"), F.col("rows").alias("rows_then"), F.col("fingerprint").alias("fingerprint_then"))
    now = hour_fingerprints(rows).withColumnsRenamed({"rows": "rows_now", "fingerprint": "fingerprint_now"})
    return now.join(then, F.col("pickup_hour_start").eqNullSafe(F.col("hour")), "full").select(
        F.coalesce("pickup_hour_start", "hour").alias("pickup_hour_start"),
        F.coalesce("rows_then", F.lit(0)).alias("rows_then"),
        F.coalesce("rows_now", F.lit(0)).alias("rows_now"),
        "fingerprint_then",
        "fingerprint_now",
        (~F.col("fingerprint_then").eqNullSafe(F.col("fingerprint_now"))).alias("changed"),
    )


def training_data_changes(spark: SparkSession, base: str, at: dt.datetime = dt.datetime(2025, 3, 1), root: str | None = None) -> DataFrame:
    """The pickup hours whose trips changed since a run that learned from what had arrived before ``at``."""
    registry, run_id = Registry(spark, root or fresh_root(spark)), uuid.uuid4().hex
    all_trips = trips(spark, base)
    known = latest_deliveries(all_trips.where(F.col(ARRIVAL) < F.lit(at).cast("timestamp_ntz")))
    hour_fingerprints(known).write.parquet(fingerprints_path(registry, run_id))
    rows = registry.spark.read.parquet(fingerprints_path(registry, run_id)).agg(F.sum("rows")).first()[0] or 0
    registry.record_run(run_id, "/fare/training-data", at, {"rows": str(rows)}, {}, "[]", None)
    return changes_since(registry, run_id, latest_deliveries(all_trips))
