"""Route history, duration estimates, fare ranges, explained fares and refreshed predictions on small trip tables."""

from __future__ import annotations

import datetime as dt
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.operators.explaining import effects, ensemble_of, known_input_scores
from farelane.operators.flat_trees import NODE, FlatTrees
from farelane.operators.ranks import kth_smallest
from farelane.plans import model_jobs
from farelane.plans.duration_model import train_duration_model
from farelane.plans.explanations import explain_fare_predictions
from farelane.plans.fare_ranges import error_margin, request_fare_ranges
from farelane.plans.route_history import with_route_history
from farelane.plans.scoring import score_by_uri
from farelane.plans.training import fresh_root, train_and_publish
from farelane.plans.trip_reports import trips as read_trips
from farelane.registry.store import Registry, model_uri

NAME = "test.ml.fare"


@pytest.fixture(scope="module")
def base(spark, small_tables, tmp_path_factory):
    """The small tables without the few rows that lack a pickup, which a small training split may never hold."""
    folder = str(tmp_path_factory.mktemp("picked-up"))
    for table in ("taxi_trips", "ride_requests"):
        rows = spark.read.parquet(f"{small_tables}/{table}.parquet").where("tpep_pickup_datetime IS NOT NULL")
        rows.coalesce(2).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.fixture(scope="module")
def published(spark, base):
    """A registry with two versions of a small model: MLlib's trees, then regularised ones."""
    registry = Registry(spark, fresh_root(spark))
    rows = read_trips(spark, base)
    train_and_publish(spark, rows, registry, NAME, trees=4, depth=4)
    train_and_publish(spark, rows, registry, NAME, alias=None, trees=4, depth=4, regularised=True)
    return registry


def test_history_holds_only_what_had_arrived(spark):
    """Made-up deliveries: trip 1 is corrected to another fare, then moved to another route."""
    t = lambda h, m=0: dt.datetime(2025, 2, 1, h, m)
    sent = [
        (1, t(1), t(1, 10), 10.0, 5, 6, t(2)),
        (1, t(1), t(1, 10), 10.0, 5, 6, t(2)),
        (1, t(1), t(1, 20), 30.0, 5, 6, t(4)),
        (1, t(1), t(1, 20), 30.0, 5, 7, t(8)),
        (2, t(2), None, float("nan"), 5, 6, t(3)),
        (3, t(3), t(3, 5), 1.0, 5, 6, t(9)),
        (4, t(5), t(5, 5), 1.0, 5, 6, t(9)),
        (5, t(8), t(8, 5), 1.0, 5, 6, t(9)),
        (6, t(8, 1), t(8, 5), 1.0, 5, 6, t(9)),
        (7, t(8, 1), t(8, 5), 1.0, 5, None, t(9)),
        (8, None, t(8, 5), 1.0, 5, 6, t(9)),
    ]
    names = "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double, pickup_zip int, dropoff_zip int, ingest_ts timestamp_ntz"
    rows = [tuple(r) for r in with_route_history(spark.createDataFrame(sent, names)).collect()]
    assert len(rows) == len(sent) and rows.count((1, t(2), 0, None, None)) == 2
    # At 3:00 trip 2 arrives just too late, at 5:00 the corrected fare counts, and at 8:01 trip 1 has left the route.
    want = {3: (1, 10.0, 10.0), 4: (2, 30.0, 20.0), 5: (2, 30.0, 20.0), 6: (1, None, None), 7: (0, None, None), 8: (0, None, None)}
    assert {r[0]: r[2:] for r in rows if r[0] > 2} == want


def test_durations_are_estimated_without_the_dropoff(spark, base):
    root = fresh_root(spark)
    out = train_duration_model(spark, base, root, "test.ml.duration", trees=8)
    minutes = (F.unix_micros(F.col("tpep_dropoff_datetime").cast("timestamp")) - F.unix_micros(F.col("tpep_pickup_datetime").cast("timestamp"))) / 60e6
    usable = read_trips(spark, base).where(minutes.between(0, 1440)).count()
    assert out.columns == ["trip_id", "ingest_ts", "trip_duration", "prediction"]
    assert out.count() == -(-usable // 10) and out.where("prediction IS NULL OR trip_duration NOT BETWEEN 0 AND 1440").count() == 0
    (run,) = Registry(spark, root).runs().collect()
    assert "dropoff" not in run["signature"] and "fare" not in run["signature"] and run["metrics"]["training_rmse"] > 0
    checks = {r["rule"]: r["rows"] for r in spark.read.parquet(f"{root}/checks/{run['run_id']}").collect()}
    assert checks["label_missing"] == read_trips(spark, base).count() - usable


def test_kth_smallest_matches_a_sort(spark):
    picker = np.random.default_rng(5)
    values = [*np.exp(picker.normal(0, 20, 500)).tolist(), *[2.5] * 200, 0.0, 5e-324, 1e300]
    df = spark.createDataFrame([(v,) for v in values], "v double").persist()
    for k in (1, 2, 3, 250, 400, len(values)):
        assert kth_smallest(df, "v", k) == sorted(values)[k - 1]
    with pytest.raises(ValueError, match="number"):
        kth_smallest(df, "v", len(values) + 1)


def test_margin_is_the_conformal_bound(spark):
    scored = spark.range(1, 20).select(F.lit(0.0).alias("fare_amount"), (F.col("id") * F.when(F.col("id") % 2 == 0, -1).otherwise(1)).cast("double").alias("prediction"))
    assert [error_margin(scored, c) for c in (0.05, 0.5, 0.9, 0.95)] == [1, 10, 18, 19]
    with pytest.raises(ValueError, match="too few"):
        error_margin(scored, 0.96)
    with pytest.raises(ValueError, match="coverage"):
        error_margin(scored, 1)


def test_ranges_hold_the_promised_share_of_new_fares(spark, base, published):
    out = request_fare_ranges(spark, base, published.root, NAME).persist()
    width = [r[0] for r in out.select(F.round(F.col("upper") - F.col("lower"), 6)).distinct().collect()]
    assert len(width) == 1 and out.count() == spark.read.parquet(f"{base}/ride_requests.parquet").count()
    _, test = score_by_uri(published, model_uri(NAME, alias="Champion"), model_jobs.split_rows(spark, base, "test"))
    held = test.agg(F.avg((F.abs(F.col("prediction") - F.col("fare_amount")) <= width[0] / 2).cast("int"))).first()[0]
    assert held == pytest.approx(0.9, abs=0.06)


def _stump(feature, threshold, left, right, rows):
    tree = np.zeros(3, NODE)
    tree[0] = (feature, threshold, True, 1, 2, 0, sum(rows), 0, 1)
    tree[1], tree[2] = (0, 0, False, 1, 1, left, rows[0], 0, 0), (0, 0, False, 2, 2, right, rows[1], 0, 0)
    return tree


def test_effects_of_a_worked_example():
    trees = FlatTrees.of(3, 100.0, [_stump(0, 1.0, -4.0, 8.0, (3, 1)), _stump(2, 0.0, 1.0, 3.0, (1, 1))])
    scores = known_input_scores(trees, np.array([[2.0, 0.0, np.nan], [0.0, 0.0, 5.0]]), np.array([0, 1, 1]), 3)
    assert scores[0, 0, 0].tolist() == [101, 101] and scores[1, 1, 1].tolist() == [109, 99]
    assert effects(scores).tolist() == [[9, -3], [-1, 1], [0, 0]]


def test_effects_match_all_orders(spark, base, published):
    """Against a walk of single rows down single trees, for both kinds of model."""
    for version in (1, 2):
        _, model = published.load(model_uri(NAME, version=version))
        trees = ensemble_of(model.stages[-1])
        rows = model.transform(model_jobs.split_rows(spark, base, "test").limit(6)).select("features", "prediction").collect()
        x = np.array([r["features"] for r in rows], np.float64)
        owner = np.array([0] * 24 + [1] * 7 + [2, 3])[-x.shape[1] :] if x.shape[1] <= 33 else np.array([0] * (x.shape[1] - 10) + [1] * 8 + [2, 3])
        scores = known_input_scores(trees, x, owner, 4)
        assert scores[1, 1, 1, 1] == pytest.approx([r["prediction"] for r in rows])

        def walk(at, row, known):
            n = trees.nodes[at]
            if not n["step"]:
                return n["value"]
            if owner[n["feature"]] in known:
                value = row[n["feature"]]
                return walk(n["left"] if (n["missing_left"] if np.isnan(value) else value <= n["threshold"]) else n["right"], row, known)
            sides = trees.nodes["rows"][[n["left"], n["right"]]]
            return np.average([walk(n["left"], row, known), walk(n["right"], row, known)], weights=sides)

        score = lambda row, known: trees.base + sum(walk(root, row, known) for root in trees.roots)
        for row, got in zip(x, effects(scores).T):
            want = np.zeros(4)
            for order in permutations(range(4)):
                for i, joins in enumerate(order):
                    want[joins] += (score(row, order[: i + 1]) - score(row, order[:i])) / 24
            assert got == pytest.approx(want)


def test_explained_fares_add_up(spark, base, published):
    out = {r["request_id"]: r for r in explain_fare_predictions(spark, base, published.root, NAME).collect()}
    plain = {r["request_id"]: r["prediction"] for r in model_jobs.score_ride_requests(spark, base, published.root, NAME).collect()}
    assert out.keys() == plain.keys() and len({r["base"] for r in out.values()}) == 1
    for id, r in out.items():
        assert r["prediction"] == pytest.approx(plain[id]) == pytest.approx(sum(r[1:6]))


def test_deliveries_are_shuffled_once_to_find_what_replaced_them(spark, small_tables):
    plan = with_route_history(read_trips(spark, small_tables))._jdf.queryExecution().executedPlan().toString()
    keys = {re.sub(r"#\w+", "", k) for k in re.findall(r"hashpartitioning\((trip_id[^)]*?), \d+\)", plan)}
    assert keys == {"trip_id"}
