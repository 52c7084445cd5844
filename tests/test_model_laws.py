"""What must hold for any fare model, on trips whose fare follows from distance, duration and hour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelane.functions.metrics import regression_metrics
from farelane.plans.scoring import compare_predictions, score_by_uri, score_rows
from farelane.plans.training import fit_model, fresh_root, train_and_publish
from farelane.registry.store import Registry, model_uri
from farelane.sources.tables import load_trip_table


@pytest.fixture(scope="module")
def trips(spark):
    """2,016 trips, twelve in each hour of a week; some lack a distance or a dropoff."""
    hours = F.col("id") % 168
    minutes = 5 + F.col("id") * 7 % 31
    miles = (F.col("id") * 13 % 97) / 10
    pickup = F.expr("TIMESTAMP_NTZ'2025-01-06' + make_dt_interval(0, CAST(id % 168 AS INT), 0, 0)")
    return (
        spark.range(2016)
        .withColumn("tpep_pickup_datetime", pickup)
        .select(
            F.col("id").alias("trip_id"),
            "tpep_pickup_datetime",
            F.when(
                F.col("id") % 70 != 1, F.col("tpep_pickup_datetime") + F.expr("make_dt_interval(0, 0, CAST(5 + id * 7 % 31 AS INT), 0)")
            ).alias("tpep_dropoff_datetime"),
            F.when(F.col("id") % 50 != 0, miles).alias("trip_distance"),
            (3 + 2.5 * miles + 0.5 * minutes + F.when(hours % 24 >= 20, 5).otherwise(0)).cast("double").alias("fare_amount"),
            F.lit(10001).alias("pickup_zip"),
            F.lit(10002).alias("dropoff_zip"),
            F.col("tpep_pickup_datetime").alias("ingest_ts"),
        )
    )


def test_metrics_of_a_worked_example(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "fare_amount double, prediction double")
    assert tuple(regression_metrics(rows).first()) == pytest.approx((4, 1.5, 1.224745, 1.0, 0.571429), abs=1e-6)


def test_a_further_tree_costs_one_job_for_each_level(spark, trips):
    jobs = []
    for trees in (1, 4):
        spark.sparkContext.setJobGroup(f"fit-{trees}", "fit")
        fit_model(trips, trees=trees, depth=3)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fit-{trees}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] <= 3 * 3


@pytest.mark.parametrize("regularised", [False, True])
def test_published_model_beats_the_mean_and_reloads_by_alias(spark, trips, regularised):
    registry, name = Registry(spark, fresh_root(spark)), "test.ml.laws"
    result = train_and_publish(spark, trips, registry, name, trees=4, depth=2, learning_rate=0.5, regularised=regularised)
    test = result.split.where("split = 'test'").drop("split")
    resolved, scored = score_by_uri(registry, model_uri(name, alias="Champion"), test)
    assert resolved.version == 1 and scored.count() == test.count()
    assert regression_metrics(scored).first()["rmse"] < test.agg(F.stddev_pop("fare_amount")).first()[0]
    both = score_rows(result.run.model, scored.withColumnRenamed("prediction", "reloaded"))
    assert both.where("NOT prediction <=> reloaded OR prediction IS NULL").count() == 0
    same = compare_predictions(registry, [model_uri(name, version=1), model_uri(name, alias="Champion")], test).collect()
    assert same[0][3:] == same[1][3:]


def test_regularised_trees_follow_missing_values(spark, trips):
    """One split on distance alone: trips without one get a prediction of their own branch, none is dropped."""
    rows = trips.withColumn("fare_amount", F.when(F.col("trip_distance").isNull(), 100.0).otherwise(10.0))
    model = fit_model(rows, trees=1, depth=1, learning_rate=1.0, regularised=True, lam=0.0)
    means = {r[0]: r[1] for r in score_rows(model, rows).groupBy(F.col("trip_distance").isNull()).agg(F.avg("prediction")).collect()}
    assert means[True] > means[False]


def test_a_table_without_key_columns_trains_and_scores(spark, trips, tmp_path):
    path, registry = str(tmp_path / "trips"), Registry(spark, fresh_root(spark))
    trips.drop("trip_id", "ingest_ts").write.orc(path)
    rows = load_trip_table(spark, path, fmt="orc")
    result = train_and_publish(spark, rows, registry, "test.ml.plain", trees=1, depth=1, key=None)
    sizes = {r["split"]: r["count"] for r in result.split.groupBy("split").count().collect()}
    assert sum(sizes.values()) == 2016 and len(sizes) == 3
    _, scored = score_by_uri(registry, model_uri("test.ml.plain", alias="Champion"), rows)
    assert scored.where("prediction IS NOT NULL").count() == 2016
