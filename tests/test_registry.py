"""Publishing, aliasing and resolving model versions in a registry under a temporary root."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from farelane.registry.store import Registry, RegistryError, model_uri


@pytest.fixture()
def registry(spark, tmp_path):
    reg = Registry(spark, str(tmp_path / "registry"))
    for run_id, status in (("r1", "FINISHED"), ("r2", "FINISHED"), ("r3", "FAILED")):
        os.makedirs(tmp_path / "registry" / "models" / run_id)
        reg.record_run(run_id, "/exp", dt.datetime(2025, 1, 1), {"max_depth": "6"}, {"training_rmse": 1.0}, "{}", f"models/{run_id}", status)
    return reg


def test_versions_count_up_per_name(registry):
    assert registry.publish("r1", "prod.ml.fare") == ("prod.ml.fare", 1, "r1")
    assert registry.publish("r2", "prod.ml.fare")[1] == 2
    assert registry.publish("r2", "dev.ml.fare")[1] == 1


def test_publish_refuses_bad_runs_and_names(registry):
    with pytest.raises(RegistryError):
        registry.publish("r3", "prod.ml.fare")
    with pytest.raises(RegistryError):
        registry.publish("nope", "prod.ml.fare")
    with pytest.raises(ValueError):
        registry.publish("r1", "two.parts")


def test_alias_moves_and_resolves_to_the_latest_change(registry):
    registry.publish("r1", "prod.ml.fare")
    registry.publish("r2", "prod.ml.fare")
    registry.set_alias("prod.ml.fare", "Champion", 1)
    assert registry.resolve(model_uri("prod.ml.fare", alias="Champion")).version == 1
    registry.set_alias("prod.ml.fare", "Champion", 2)
    resolved = registry.resolve(model_uri("prod.ml.fare", alias="Champion"))
    assert (resolved.version, resolved.run_id) == (2, "r2")
    with pytest.raises(RegistryError):
        registry.set_alias("prod.ml.fare", "Champion", 9)
    with pytest.raises(RegistryError):
        registry.resolve(model_uri("prod.ml.fare", alias="champion"))  # aliases are case-sensitive


def test_resolve_frame_explains_failures(registry):
    registry.publish("r1", "prod.ml.fare")
    registry.set_alias("prod.ml.fare", "Champion", 1)
    uris = ["models:/prod.ml.fare/1", "models:/prod.ml.fare@Champion", "models:/prod.ml.fare/5", "not-a-uri"]
    out = {r["uri"]: r for r in registry.resolve_frame(uris).collect()}
    assert out["models:/prod.ml.fare/1"]["version"] == 1 and out["models:/prod.ml.fare/1"]["error"] is None
    assert out["models:/prod.ml.fare@Champion"]["version"] == 1
    assert out["models:/prod.ml.fare/5"]["error"] is not None
    assert out["not-a-uri"]["error"] is not None


def test_publish_refuses_a_run_without_a_saved_model(registry):
    registry.record_run("r4", "/exp", dt.datetime(2025, 1, 1), {}, {}, "{}", "models/r4")
    with pytest.raises(RegistryError, match="no_model"):
        registry.publish("r4", "prod.ml.fare")


def test_a_version_number_too_long_to_exist_is_unknown(registry):
    registry.publish("r1", "prod.ml.fare")
    row = registry.resolve_frame(["models:/prod.ml.fare/12345678901234567890123"]).first()
    assert (row["version"], row["error"]) == (None, "unknown_version")


def test_rollback_restores_the_version_before_the_latest_change(registry):
    registry.publish("r1", "prod.ml.fare")
    registry.publish("r2", "prod.ml.fare")
    registry.set_alias("prod.ml.fare", "Champion", 1)
    with pytest.raises(RegistryError, match="no_earlier_version"):
        registry.rollback_alias("prod.ml.fare", "Champion")
    registry.set_alias("prod.ml.fare", "Champion", 2)
    assert registry.rollback_alias("prod.ml.fare", "Champion")[2:] == (1, 3)
    assert registry.rollback_alias("prod.ml.fare", "Champion")[2:] == (2, 4)


def test_each_version_names_its_own_inputs():
    from farelane.plans.scoring import signature_of
    from farelane.registry.store import ResolvedModel
    from farelane.sources.tables import TRIP_SIGNATURE

    saved = '{"inputs": [{"name": "trip_distance", "type": "double"}]}'
    assert signature_of(ResolvedModel("u", "n", 1, "r", "p", saved)).fieldNames() == ["trip_distance"]
    assert signature_of(ResolvedModel("u", "n", 1, "r", "p")) == TRIP_SIGNATURE


def test_decimals_and_missing_columns_do_not_conform(spark):
    from farelane.sources.tables import TRIP_SIGNATURE, SchemaMismatch, conform

    trips = spark.sql("SELECT TIMESTAMP_NTZ'2025-01-01' tpep_pickup_datetime, TIMESTAMP_NTZ'2025-01-01' tpep_dropoff_datetime, 1.5BD trip_distance")
    for bad in (trips, trips.drop("trip_distance")):
        with pytest.raises(SchemaMismatch, match="trip_distance"):
            conform(bad, TRIP_SIGNATURE)


def test_small_tables_hold_the_given_rows(spark):
    from farelane.registry.store import RUNS_SCHEMA
    from farelane.session import small_table

    now = dt.datetime(2025, 1, 1, 12, 30, 0, 5)
    row = ("r1", "/exp", now, now, None, {"depth": "6", "leaves": None}, {"rmse": float("inf")}, "{}", None)
    assert [tuple(r) for r in small_table(spark, [row, row], RUNS_SCHEMA).collect()] == [row, row]
    assert small_table(spark, [], RUNS_SCHEMA).count() == 0


def test_resolving_a_uri_starts_no_python_workers(registry):
    registry.publish("r1", "prod.ml.fare")
    plan = registry.resolve_frame(["models:/prod.ml.fare/1"])._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan
