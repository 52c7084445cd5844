"""Regularised boosting against a brute-force NumPy search over every split."""

from __future__ import annotations

import gc

import numpy as np
import pytest

from pyspark.sql import functions as F

from farelane.operators import histogram_trees
from farelane.operators.boosting import RegularisedBoosting
from farelane.operators.flat_trees import FlatTrees
from farelane.operators.histogram_trees import Growth, fit_ensembles


def brute_force(X, y, rounds, depth, eta, lam, gamma=0.0):
    """At every node try each distinct threshold and both branches for missing values; keep the best."""

    def grow(rows, g, levels):
        """What the tree below a node adds to the predictions of its ``rows``."""
        G, H = g[rows].sum(), float(len(rows))
        best = None
        for f in range(X.shape[1]) if levels else ():
            x = X[rows, f]
            miss = np.isnan(x)
            for t in np.unique(x[~miss]):
                for missing_left in (False, True):
                    left = (x <= t) | (miss & missing_left)
                    hl, hr = left.sum(), (~left).sum()
                    if hl == 0 or hr == 0:
                        continue
                    gl, gr = g[rows[left]].sum(), g[rows[~left]].sum()
                    score = gl * gl / (hl + lam) + gr * gr / (hr + lam) - G * G / (H + lam)
                    rank = (round(score, 6), -f, -t, not missing_left)
                    if best is None or rank > best[0]:
                        best = (rank, left, score)
        added = np.zeros(len(y))
        if best is None or not best[2] / 2 > gamma:
            added[rows] = -eta * G / (H + lam)
            return added
        return grow(rows[best[1]], g, levels - 1) + grow(rows[~best[1]], g, levels - 1)

    pred = np.full(len(y), float(np.mean(y)))
    for _ in range(rounds):
        pred = pred + grow(np.arange(len(y)), pred - y, depth)
    return pred


def data(seed=0, n=300):
    rng = np.random.default_rng(seed)
    X = np.column_stack([rng.integers(0, 12, n).astype(float), rng.normal(size=n).round(2), rng.integers(0, 3, n).astype(float)])
    X[rng.random(n) < 0.1, 1] = np.nan  # missing values in one feature
    y = 3 * X[:, 0] + np.where(np.isnan(X[:, 1]), 5.0, X[:, 1]) + rng.normal(size=n)
    return X, y


@pytest.mark.parametrize("depth, buckets", [(1, 2), (1, 256), (2, 256)])
def test_trees_match_brute_force(spark, depth, buckets):
    X, y = data()
    rows = [tuple(None if np.isnan(v) else float(v) for v in x) + (float(t),) for x, t in zip(X, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    booster = RegularisedBoosting(["a", "b", "c"], "y", rounds=3, depth=depth, eta=0.3, lam=1.0, buckets=buckets)
    model = booster.fit(df)
    got = np.array([r[0] for r in model.transform(df).select("prediction").collect()])
    want = brute_force(X, y, rounds=3, depth=depth, eta=0.3, lam=1.0)
    np.testing.assert_allclose(got, want, rtol=1e-9, atol=1e-9)


def test_model_round_trips_through_json(spark):
    X, y = data(1, 100)
    rows = [tuple(None if np.isnan(v) else float(v) for v in x) + (float(t),) for x, t in zip(X, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    model = RegularisedBoosting(["a", "b", "c"], "y", rounds=2, depth=2).fit(df)
    from farelane.operators.boosting import BoostedModel

    again = BoostedModel.from_json(model.to_json())
    a = [r[0] for r in model.transform(df).select("prediction").collect()]
    b = [r[0] for r in again.transform(df).select("prediction").collect()]
    assert a == b


def arrays(spark, X, y, partitions=3):
    rows = [([None if np.isnan(v) else float(v) for v in x], float(t)) for x, t in zip(X, y)]
    return spark.createDataFrame(rows, "features array<double>, label double").repartition(partitions)


@pytest.mark.parametrize("depth", [1, 3])
def test_merged_histograms_match_brute_force(spark, depth):
    X, y = data(4, 200)  # fewer rows than bins, so that every value is a threshold
    (trees,) = fit_ensembles(arrays(spark, X, y), "features", "label", [Growth(rounds=10, depth=depth)])
    np.testing.assert_allclose(trees.predict(X), brute_force(X, y, 10, depth, 0.3, 1.0), rtol=1e-9, atol=1e-9)


def test_trees_do_not_depend_on_partitions_or_company(spark, monkeypatch):
    X, y = data(5, 300)  # few enough for exact quantiles
    alone = [fit_ensembles(arrays(spark, X, y, n), "features", "label", [Growth(rounds=12, depth=4)], 32)[0] for n in (1, 7)]
    monkeypatch.setattr(histogram_trees, "DIRECT", 0)  # sums are added up in the cluster
    together = fit_ensembles(arrays(spark, X, y), "features", "label", [Growth(rounds=2, depth=2), Growth(rounds=12, depth=4)], 32)
    assert alone[0].to_json() == alone[1].to_json() == together[1].to_json()
    assert len(together[0].roots) == 2


def test_one_hot_slots_share_a_column(spark):
    X, y = data(9, 200)
    kind = np.arange(len(y)) % 5
    X = np.hstack([X, kind[:, None] == np.arange(5), -1.0 * (kind[:, None] == np.arange(2))])
    y = y + 2 * kind + 4 * (kind == 1)
    (trees,) = fit_ensembles(arrays(spark, X, y), "features", "label", [Growth(rounds=5, depth=3)])
    np.testing.assert_allclose(trees.predict(X), brute_force(X, y, 5, 3, 0.3, 1.0), rtol=1e-9, atol=1e-9)
    bins = histogram_trees.Bins([sorted(set(x[~np.isnan(x)])) for x in X.T])
    blocks = spark.sparkContext.parallelize([{"slots": bins.slots_of(x).tobytes()} for x in (X[:90], X[90:])], 2)
    columns = histogram_trees.find_columns(blocks, bins)
    assert [3, 4, 5, 6, 7] in columns.members and sum(map(len, columns.members)) == 10


def test_flat_trees_score_like_expressions(spark):
    X, y = data(6, 300)
    rows = arrays(spark, X, y).select("*", *[F.get("features", F.lit(i)).alias(c) for i, c in enumerate("abc")])
    model = RegularisedBoosting(["a", "b", "c"], "label", rounds=3, depth=3).fit(rows)
    flat = model.flat()
    again = FlatTrees.from_json(flat.to_json())
    scored = rows.select(model.prediction().alias("expression"), again.prediction("features").alias("walked"))
    assert scored.where("expression = walked").count() == 300
    missing = spark.range(1).select(again.prediction(F.lit(None).cast("array<double>")))
    assert missing.first()[0] == flat.predict(np.full((1, 3), np.nan))[0]


def test_leaf_limit_splits_the_best_leaf_first(spark):
    X, y = data(7, 240)
    (trees,) = fit_ensembles(arrays(spark, X, y), "features", "label", [Growth(rounds=2, depth=None, leaves=9, eta=1.0)])
    g = np.full(len(y), y.mean()) - y
    for root, end in zip(trees.roots, [*trees.roots[1:], len(trees.nodes)]):
        nodes = trees.nodes[root:end]
        assert (nodes["step"] == 0).sum() == 9
        open_ = {0: np.arange(len(y))}
        for step in range(1, 9):  # by brute force, no open leaf has a better split than the one taken
            at = int(np.flatnonzero(nodes["step"] == step)[0])
            best = {leaf: best_score(X[rows], g[rows]) for leaf, rows in open_.items()}
            assert nodes[at]["score"] == pytest.approx(best[at]) == pytest.approx(max(best.values()))
            rows, x = open_[at], X[open_.pop(at), nodes[at]["feature"]]
            left = (x <= nodes[at]["threshold"]) | (np.isnan(x) & nodes[at]["missing_left"])
            open_[nodes[at]["left"] - root], open_[nodes[at]["right"] - root] = rows[left], rows[~left]
        for leaf, rows in open_.items():
            assert nodes[leaf]["rows"] == len(rows)
            g[rows] += nodes[leaf]["value"]


def best_score(X, g, lam=1.0):
    """The highest score of any split of these rows, 0 if none gains."""
    part = lambda rows: g[rows].sum() ** 2 / (rows.sum() + lam)
    best = 0.0
    for x in X.T:
        for t in np.unique(x[~np.isnan(x)]):
            for left in (x <= t, (x <= t) | np.isnan(x)):
                if left.any() and not left.all():
                    best = max(best, part(left) + part(~left) - part(np.ones(len(g), bool)))
    return best


@pytest.mark.parametrize("direction", [1, -1])
def test_directions_hold_on_a_grid(spark, direction):
    X, y = data(8, 600)
    y = direction * (y + 10 * np.sin(3 * np.nan_to_num(X[:, 1])))  # wavy in the feature that must not wave
    (trees,) = fit_ensembles(arrays(spark, X, y), "features", "label", [Growth(rounds=15, depth=4, directions={1: direction})], 64)
    grid = np.linspace(-4, 4, 200)
    for row in X[:50]:
        line = np.repeat(row[None], len(grid), axis=0)
        line[:, 1] = grid
        assert (direction * np.diff(trees.predict(line)) >= -1e-12).all()
    assert np.mean((trees.predict(X) - y) ** 2) < y.var()


def test_no_labelled_rows(spark):
    rows = spark.createDataFrame([([1.0], None)], "features array<double>, label double")
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_ensembles(rows, "features", "label", [Growth()])
    with pytest.raises(ValueError, match="no labelled rows"):
        RegularisedBoosting(["x"], "label").fit(rows.select(F.lit(1.0).alias("x"), "label"))


def test_rows_reach_the_same_leaf_whether_walked_or_looked_up():
    """Children that were opened ahead but never split for good are no leaves."""
    rng = np.random.default_rng(5)
    x = np.stack([rng.integers(0, 20, 500), rng.integers(20, 50, 500)]).astype(np.uint16)
    column, low, high = np.array([0, 1, 0, 0, 0, 1, 0, 0, 0]), np.array([3, 25, 9, 0, 0, 40, 0, 0, 0]), np.array([11, 44, 19, 0, 0, 49, 0, 0, 0])
    child = np.array([1, 2, 3, 4, 5, 6, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, 8, 8])  # 7 and 8 hang below nothing
    tree = histogram_trees.Route(column, low, high, child, 2, np.zeros(9), 50)
    at = np.zeros(500, np.int64)
    for _ in range(2):
        slot = x[column[at], np.arange(500)]
        at = child[2 * at + ((slot >= low[at]) & (slot <= high[at]))]
    assert set(at) == {3, 4, 5, 6}
    assert (tree.walk(x) == at).all()
    ends, _ = tree._open_ends(2)
    assert ends.tolist() == [3, 4, 5, 6]


def test_indicators_keep_both_edges_however_rare_a_value_is(spark):
    rows = spark.range(3000).select(F.array((F.col("id") > 0).cast("double"), F.col("id").cast("double")).alias("features"))
    flags, numbers = histogram_trees.quantile_bins(rows, 2, 16).edges
    assert flags.tolist() == [0.0, 1.0]
    assert len(numbers) == 15


def test_short_tasks_do_not_collect_loaded_modules_again(spark):
    def set_aside(_):
        list(histogram_trees._add_up([], 4)(iter([])))
        yield gc.get_freeze_count()

    assert spark.sparkContext.parallelize([0], 1).mapPartitions(set_aside).first() > 0
