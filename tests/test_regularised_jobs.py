"""Published regularised models, signatures, retraining and importance on small trip tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from farelane.functions.metrics import regression_metrics
from farelane.plans import model_jobs
from farelane.plans.data_changes import training_data_changes
from farelane.plans.retraining import retrain_and_promote
from farelane.plans.scoring import score_by_uri
from farelane.plans.training import fresh_root
from farelane.registry.store import Registry, model_uri
from farelane.sources.tables import SchemaMismatch


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """4,032 trips over all hours of a week, with missing distances and dropoffs, and requests like them."""
    folder = str(tmp_path_factory.mktemp("trips"))
    pickup = F.expr("TIMESTAMP_NTZ'2025-02-03' + make_dt_interval(0, CAST(id % 168 AS INT), CAST(id % 7 AS INT), 0)")
    minutes, miles = 5 + F.col("id") * 7 % 31, (F.col("id") * 13 % 97) / 10
    trips = spark.range(4032).select(
        F.col("id").alias("trip_id"),
        pickup.alias("tpep_pickup_datetime"),
        F.when(F.col("id") % 70 != 1, pickup + F.expr("make_dt_interval(0, 0, CAST(5 + id * 7 % 31 AS INT), 0)")).alias("tpep_dropoff_datetime"),
        F.when(F.col("id") % 50 != 0, miles).alias("trip_distance"),
        F.when(F.col("id") % 90 != 0, 3 + 2.5 * miles + 0.3 * minutes + 4 * F.sin(miles * 3)).alias("fare_amount"),
        F.lit(10001).alias("pickup_zip"),
        F.lit(10002).alias("dropoff_zip"),
        (pickup + F.expr("make_dt_interval(0, 1, 0, 0)")).alias("ingest_ts"),
    )
    trips.write.parquet(f"{folder}/taxi_trips.parquet")
    requests = trips.where("trip_id % 10 = 0").select("trip_distance", F.col("trip_id").alias("request_id"), "tpep_dropoff_datetime", "tpep_pickup_datetime")
    requests.write.parquet(f"{folder}/ride_requests.parquet")
    return folder


def test_versions_read_the_columns_of_their_own_signature(spark, base, tmp_path):
    root, name = fresh_root(spark), "test.ml.inputs"
    out = {(r["request_id"], r["version"]): r["prediction"] for r in model_jobs.score_by_saved_signature(spark, base, root=root, name=name, trees=4).collect()}
    registry = Registry(spark, root)
    inputs = {r["signature"] for r in registry.runs().collect()}
    assert {tuple(c["name"] for c in json.loads(s)["inputs"]) for s in inputs} == {
        ("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance"),
        ("tpep_pickup_datetime", "trip_distance"),
    }
    requests = spark.read.parquet(f"{base}/ride_requests.parquet")
    assert len(out) == 2 * requests.count() and None not in out.values()
    without = requests.drop("tpep_dropoff_datetime").withColumn("prediction", F.lit("an earlier one"))
    _, scored = score_by_uri(registry, model_uri(name, version=2), without)
    assert scored.columns == ["trip_distance", "request_id", "tpep_pickup_datetime", "prediction"]
    assert all(r["prediction"] == out[r["request_id"], 2] for r in scored.collect())
    with pytest.raises(SchemaMismatch, match="tpep_dropoff_datetime"):
        score_by_uri(registry, model_uri(name, version=1), without)


def test_only_a_better_model_becomes_champion(spark, base):
    registry, name = Registry(spark, fresh_root(spark)), "test.ml.champion"
    trips = spark.read.parquet(f"{base}/taxi_trips.parquet")
    weak, good = {"trees": 1, "depth": 1}, {"trees": 12, "depth": 4}
    first = retrain_and_promote(trips, registry, name, [weak, good, good]).collect()
    assert [r["version"] for r in first] == [None, 1, None] and first[1]["promoted"] and first[1]["champion_rmse"] is None
    assert first[1]["validation_rmse"] == first[2]["validation_rmse"] < first[0]["validation_rmse"]
    (second,) = retrain_and_promote(trips, registry, name, [weak]).collect()
    assert second["version"] == 2 and not second["promoted"] and second["champion_rmse"] == first[1]["test_rmse"] < second["test_rmse"]
    assert registry.resolve(model_uri(name, alias="Champion")).version == 1 and registry.runs().count() == 4
    with pytest.raises(ValueError, match="objective"):
        retrain_and_promote(trips, registry, name, [{"objective": "other"}])


def test_changed_hours_are_found(spark, tmp_path):
    """Made-up deliveries around a run at noon: one trip is corrected, one arrives late, one is sent twice."""
    t = lambda h, m=0: dt.datetime(2025, 2, 1, h, m)
    rows = [(1, t(1), 5.0, t(2)), (2, t(1, 30), 0.0, t(2)), (3, t(3), None, t(4)), (4, t(5), 1.0, t(6)), (5, None, 1.0, t(6))]
    later = [(1, t(1), 6.0, t(13)), (2, t(1, 30), -0.0, t(13)), (6, t(3, 59), 2.0, t(14)), (4, t(5), 1.0, t(15)), (7, t(9), float("nan"), t(15))]
    schema = "trip_id long, tpep_pickup_datetime timestamp_ntz, fare_amount double, ingest_ts timestamp_ntz"
    trips = spark.createDataFrame(rows + later, schema).selectExpr("*", "tpep_pickup_datetime tpep_dropoff_datetime", "1.0D trip_distance")
    trips.write.parquet(f"{tmp_path}/taxi_trips.parquet")
    found = training_data_changes(spark, str(tmp_path), at=t(12), root=str(tmp_path / "root")).collect()
    got = {r["pickup_hour_start"]: (r["rows_then"], r["rows_now"], r["changed"]) for r in found}
    assert got == {t(1): (2, 2, True), t(3): (1, 2, True), t(5): (1, 1, False), None: (1, 1, False), t(9): (0, 1, True)}


def test_later_arrivals_never_reach_a_months_model(spark, tmp_path):
    """Trips of three months; those of January that arrived in April get another fare in the second table."""
    from farelane.plans.backtest import backtest_by_month

    day = F.expr("TIMESTAMP_NTZ'2025-01-01' + make_dt_interval(CAST(id % 90 AS INT), CAST(id % 24 AS INT), 0, 0)")
    late = F.col("id") % 20 == 0
    trips = spark.range(3600).select(
        F.col("id").alias("trip_id"),
        day.alias("tpep_pickup_datetime"),
        (day + F.expr("make_dt_interval(0, 0, 20, 0)")).alias("tpep_dropoff_datetime"),
        (F.col("id") % 37 / 4).alias("trip_distance"),
        (3 + F.col("id") % 37 * 0.7).cast("double").alias("fare_amount"),
        (F.when(late, F.expr("TIMESTAMP_NTZ'2025-04-01'")).otherwise(day + F.expr("make_dt_interval(0, 0, 21, 0)"))).alias("ingest_ts"),
    )
    changed = trips.withColumn("fare_amount", F.when(F.expr("ingest_ts >= '2025-04-01' AND tpep_pickup_datetime < '2025-02-01'"), 500.0).otherwise(F.col("fare_amount")))
    errors = []
    for name, rows in (("plain", trips), ("changed", changed)):
        rows.write.parquet(f"{tmp_path}/{name}/taxi_trips.parquet")
        errors.append([tuple(r) for r in backtest_by_month(spark, f"{tmp_path}/{name}", trees=5, depth=3).collect()])
    assert [str(r[0]) for r in errors[0]] == ["2025-02-01", "2025-03-01"]
    assert errors[0] == errors[1] and changed.where("fare_amount = 500").count() > 0
    assert all(r[3] < r[6] for r in errors[0])
