"""The training job end to end on the small trip table, with a few trees to keep it quick."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from farelane.plans.model_jobs import score_reloaded_model
from farelane.plans.scoring import score_by_uri
from farelane.plans.training import fresh_root, train_and_publish, train_and_publish_each
from farelane.registry.store import Registry, model_uri
from farelane.sources.tables import SchemaMismatch, conform, load_trip_table, TRIP_SIGNATURE


@pytest.fixture(scope="module")
def trained(spark, small_tables):
    trips = load_trip_table(spark, os.path.join(small_tables, "taxi_trips.parquet"))
    registry = Registry(spark, fresh_root(spark))
    result = train_and_publish(spark, trips, registry, "test.ml.fare", trees=5, depth=3)
    return trips, registry, result


def test_split_sizes_and_publish(trained):
    trips, registry, result = trained
    labeled = trips.where(F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount")).count()
    counts = {r["split"]: r["count"] for r in result.split.groupBy("split").count().collect()}
    assert sum(counts.values()) == labeled
    assert result.unlabeled_rows == trips.count() - labeled
    assert result.version == 1
    assert registry.resolve(model_uri("test.ml.fare", alias="Champion")).version == 1


def test_requests_in_any_column_order_are_conformed(spark, trained, small_tables):
    _, registry, _ = trained
    requests = spark.read.parquet(os.path.join(small_tables, "ride_requests.parquet"))
    _, scored = score_by_uri(registry, model_uri("test.ml.fare", alias="Champion"), requests, keep=["request_id"])
    assert scored.count() == requests.count()
    with pytest.raises(SchemaMismatch):
        conform(requests.drop("trip_distance"), TRIP_SIGNATURE)
    with pytest.raises(SchemaMismatch):
        conform(requests.withColumn("trip_distance", F.lit("far")), TRIP_SIGNATURE)


def test_reloaded_model_scores_the_same(spark, data_root):
    # Large enough for trips without a pickup time to be among those trained on.
    out = score_reloaded_model(spark, os.path.join(data_root, "sf0.01"), trees=3)
    assert out.where(F.col("prediction") != F.col("prediction_reloaded")).count() == 0
    assert out.count() > 0


def test_models_trained_together_are_those_trained_alone(spark, trained):
    trips, _, alone = trained
    registry = Registry(spark, fresh_root(spark))
    models = [("Champion", {"trees": 2, "depth": 2}), ("Challenger", {"trees": 5, "depth": 3})]
    first, second = train_and_publish_each(trips, registry, "test.ml.pair", models)
    trees = lambda result: result.run.model.stages[-1].ensemble().to_json()
    assert trees(second) == trees(alone) != trees(first)
    assert second.run.params == alone.run.params and second.run.signature == alone.run.signature
    assert second.run.metrics == pytest.approx(alone.run.metrics)
    assert [registry.resolve(model_uri("test.ml.pair", alias=alias)).version for alias, _ in models] == [1, 2]
    assert first.unlabeled_rows == second.unlabeled_rows == alone.unlabeled_rows


def test_models_that_are_saved_side_by_side_keep_their_paths(spark, tmp_path):
    from farelane.operators.features import pickup_features, trip_features
    from farelane.operators.stages import FunctionStage
    from farelane.plans.training import save_models

    models = {str(tmp_path / name): PipelineModel([FunctionStage.of(f)]) for name, f in (("a", trip_features), ("b", pickup_features))}
    save_models([(model, path) for path, model in models.items()])
    for path, model in models.items():
        assert PipelineModel.load(path).stages[0].getOrDefault("function") == model.stages[0].getOrDefault("function")
