"""L2-regularised gradient boosting for squared error, with learned missing-value branches.

Following Chen and Guestrin (KDD 2016) for the squared loss, where every
row has hessian 1: with ``g = prediction - label``, a node holding gradient
sum ``G`` over ``H`` rows has value ``-eta * G / (H + lambda)``; a split
``x <= t`` scores ``GL^2/(HL+lambda) + GR^2/(HR+lambda) - G^2/(H+lambda)``
and is taken when half the score exceeds ``gamma``. Rows whose feature is
missing all go left or all go right, whichever scores better. Ties go to the
lower feature index, then the lower threshold, then missing to the right.

Each tree level is one distributed pass:

1. a histogram ``groupBy(node, feature, value).agg(sum(g), count)``, combined
   map-side, so a hot value or node never ships its rows;
2. running sums over ascending values per (node, feature), computed in
   value-quantile buckets (a window per bucket plus broadcast bucket
   offsets), so no task holds a whole feature;
3. the score of every candidate, and the best candidate per node.

Only the best split of each node reaches the Spark driver. Thresholds are
exact distinct values, or the upper edges of ``max_bins`` quantile bins when
that is set.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelane.operators.flat_trees import NODE, FlatTrees
from farelane.operators.histogram_trees import Growth, fit_ensembles
from farelane.session import checkpoint_dir

_G, _Y, _P, _NODE = "__g", "__y", "__p", "__node"
_SCORE_DECIMALS = 6


@dataclass
class SplitNode:
    feature: int
    threshold: float
    missing_left: bool
    score: float
    left: int
    right: int


@dataclass
class Tree:
    nodes: dict[int, SplitNode] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)

    def expr(self, features: list[Column], node: int = 0) -> Column:
        if node in self.leaves:
            return F.lit(float(self.leaves[node]))
        s = self.nodes[node]
        go_left = F.coalesce(features[s.feature] <= F.lit(s.threshold), F.lit(s.missing_left))
        return F.when(go_left, self.expr(features, s.left)).otherwise(self.expr(features, s.right))

    def to_json(self) -> dict:
        return {
            "nodes": {str(k): vars(v) for k, v in self.nodes.items()},
            "leaves": {str(k): v for k, v in self.leaves.items()},
        }

    @classmethod
    def from_json(cls, d: dict) -> "Tree":
        return cls({int(k): SplitNode(**v) for k, v in d["nodes"].items()}, {int(k): v for k, v in d["leaves"].items()})


@dataclass
class BoostedModel:
    features: list[str]
    base_score: float
    trees: list[Tree]
    eta: float
    lam: float

    def _cols(self) -> list[Column]:
        return [F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")) for f in self.features]

    def prediction(self, rounds: int | None = None) -> Column:
        cols = self._cols()
        out = F.lit(self.base_score)
        for t in self.trees[: len(self.trees) if rounds is None else rounds]:
            out = out + t.expr(cols)
        return out

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.prediction())

    def flat(self) -> FlatTrees:
        """The same trees as arrays, for features in the order of ``features``."""
        trees = []
        for tree in self.trees:
            ids = sorted([*tree.nodes, *tree.leaves])
            place, out = {id: i for i, id in enumerate(ids)}, np.zeros(len(ids), NODE)
            for i, id in enumerate(ids):
                if id in tree.leaves:
                    out[i]["left"] = out[i]["right"] = i
                    out[i]["value"] = tree.leaves[id]
                else:
                    s = tree.nodes[id]
                    out[i] = (s.feature, s.threshold, s.missing_left, place[s.left], place[s.right], 0.0, 0, s.score, i + 1)
            trees.append(out)
        return FlatTrees.of(len(self.features), self.base_score, trees)

    def to_json(self) -> str:
        return json.dumps(
            {"features": self.features, "base_score": self.base_score, "eta": self.eta, "lam": self.lam, "trees": [t.to_json() for t in self.trees]}
        )

    @classmethod
    def from_json(cls, text: str) -> "BoostedModel":
        d = json.loads(text)
        return cls(d["features"], d["base_score"], [Tree.from_json(t) for t in d["trees"]], d["eta"], d["lam"])


def _feature_array(n: int) -> Column:
    return F.array(*[F.col(f"__f{i}") for i in range(n)])


def gradient_histogram(data: DataFrame, n_features: int) -> DataFrame:
    """(node, feature, value, G, H) with value null for missing; one map-side-combined aggregate."""
    exploded = data.select(_NODE, _G, F.posexplode(_feature_array(n_features)).alias("feature", "value"))
    return exploded.groupBy(_NODE, "feature", "value").agg(F.sum(_G).alias("G"), F.count(F.lit(1)).alias("H"))


def value_edges(hist: DataFrame, buckets: int) -> dict[int, list[float]]:
    """Per feature, ``buckets - 1`` approximate quantiles of its distinct present values."""
    ps = [k / buckets for k in range(1, buckets)]
    present = hist.where(F.col("value").isNotNull()).select("feature", "value").distinct()
    rows = present.groupBy("feature").agg(F.percentile_approx("value", ps, 10 * buckets).alias("e")).collect()
    return {r["feature"]: sorted(set(r["e"])) for r in rows}


def _running_sums(hist: DataFrame, edges: dict[int, list[float]]) -> DataFrame:
    """Add cumG, cumH: sums over values <= value within (node, feature), bucket by bucket."""
    present = hist.where(F.col("value").isNotNull())
    edge_arr = None
    for feat, e in edges.items():
        arr = F.array(*[F.lit(float(x)) for x in e])
        edge_arr = F.when(F.col("feature") == feat, arr) if edge_arr is None else edge_arr.when(F.col("feature") == feat, arr)
    if edge_arr is None:
        return present.withColumn("bucket", F.lit(0)).withColumn("cumG", F.lit(0.0)).withColumn("cumH", F.lit(0))
    v = F.col("value")
    bucketed = present.withColumn("bucket", F.size(F.filter(edge_arr, lambda x: x < v)))
    totals = bucketed.groupBy(_NODE, "feature", "bucket").agg(F.sum("G").alias("bG"), F.sum("H").alias("bH"))
    before = Window.partitionBy(_NODE, "feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _NODE,
        "feature",
        "bucket",
        F.coalesce(F.sum("bG").over(before), F.lit(0.0)).alias("oG"),
        F.coalesce(F.sum("bH").over(before), F.lit(0)).alias("oH"),
    )
    upto = Window.partitionBy(_NODE, "feature", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.join(F.broadcast(offsets), [_NODE, "feature", "bucket"])
        .withColumn("cumG", F.col("oG") + F.sum("G").over(upto))
        .withColumn("cumH", F.col("oH") + F.sum("H").over(upto))
    )


def best_splits(
    hist: DataFrame,
    lam: float,
    edges: dict[int, list[float]],
) -> tuple[dict[int, dict], dict[int, tuple[float, int]]]:
    """Best candidate split per node, and (G, H) totals per node, from a gradient histogram.

    The running sums are computed bucket by bucket between ``edges`` (from
    :func:`value_edges`), so no task gets all values of a feature.
    """
    totals = hist.groupBy(_NODE, "feature").agg(
        F.sum("G").alias("Gt"),
        F.sum("H").alias("Ht"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("G"))), F.lit(0.0)).alias("Gm"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("H"))), F.lit(0)).alias("Hm"),
    )
    total_rows = totals.collect()
    node_totals = {r[_NODE]: (r["Gt"], r["Ht"]) for r in total_rows if r["feature"] == 0}
    small = hist.sparkSession.createDataFrame(total_rows, totals.schema)
    sums = _running_sums(hist, edges)
    cands = sums.join(F.broadcast(small), [_NODE, "feature"])
    lam_ = F.lit(float(lam))
    parent = F.col("Gt") * F.col("Gt") / (F.col("Ht") + lam_)

    def side(missing_left: bool) -> Column:
        gl = F.col("cumG") + (F.col("Gm") if missing_left else F.lit(0.0))
        hl = F.col("cumH") + (F.col("Hm") if missing_left else F.lit(0))
        gr, hr = F.col("Gt") - gl, F.col("Ht") - hl
        score = gl * gl / (hl + lam_) + gr * gr / (hr + lam_) - parent
        valid = (hl > 0) & (hr > 0)
        rank = F.struct(
            F.round(score, _SCORE_DECIMALS).alias("s"),
            (-F.col("feature")).alias("f"),
            (-F.col("value")).alias("t"),
            F.lit(not missing_left).alias("mr"),
        )
        payload = F.struct(
            F.col("feature"),
            F.col("value").alias("threshold"),
            F.lit(missing_left).alias("missing_left"),
            score.alias("score"),
            gl.alias("GL"),
            hl.alias("HL"),
            gr.alias("GR"),
            hr.alias("HR"),
        )
        return F.when(valid, F.struct(rank.alias("rank"), payload.alias("split")))

    both = cands.select(_NODE, F.explode(F.array(side(False), side(True))).alias("c")).where(F.col("c").isNotNull())
    best = both.groupBy(_NODE).agg(F.max_by(F.col("c.split"), F.col("c.rank")).alias("b")).select(_NODE, "b.*")
    splits = {r[_NODE]: r.asDict() for r in best.collect()}
    return splits, node_totals


class RegularisedBoosting:
    """Fit trees of depth ``depth`` to squared error, one distributed histogram pass per level."""

    def __init__(
        self,
        features: list[str],
        label: str,
        rounds: int = 3,
        depth: int = 1,
        eta: float = 0.3,
        lam: float = 1.0,
        gamma: float = 0.0,
        max_bins: int | None = None,
        buckets: int = 256,
        checkpoint_every: int = 10,
    ):
        self.features, self.label = list(features), label
        self.rounds, self.depth, self.eta, self.lam, self.gamma = rounds, depth, eta, lam, gamma
        self.max_bins, self.buckets, self.checkpoint_every = max_bins, buckets, checkpoint_every

    def _prepare(self, df: DataFrame) -> DataFrame:
        cols = [F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias(f"__f{i}") for i, f in enumerate(self.features)]
        y = F.col(self.label).cast("double")
        data = df.where(y.isNotNull() & ~F.isnan(y)).select(*cols, y.alias(_Y))
        if self.max_bins:
            data = self._bin(data)
        return data

    def _bin(self, data: DataFrame) -> DataFrame:
        ps = [k / self.max_bins for k in range(1, self.max_bins + 1)]
        row = data.agg(*[F.percentile_approx(f"__f{i}", ps, 10 * self.max_bins).alias(f"e{i}") for i in range(len(self.features))]).first()
        out = {}
        for i in range(len(self.features)):
            edges = sorted(set(row[f"e{i}"] or []))
            if not edges:
                continue
            c = F.col(f"__f{i}")
            arr = F.array(*[F.lit(float(e)) for e in edges])
            upper = F.get(F.filter(arr, lambda e: e >= c), F.lit(0))
            out[f"__f{i}"] = F.coalesce(upper, c)
        return data.withColumns(out)

    def fit(self, df: DataFrame) -> BoostedModel:
        self._edges: dict[int, list[float]] | None = None
        checkpoint_dir(df.sparkSession)
        data = self._prepare(df).persist()
        try:
            base = data.agg(F.avg(_Y)).first()[0]
            if base is None:
                raise ValueError("no labelled rows to fit on")
            model = BoostedModel(self.features, float(base), [], self.eta, self.lam)
            cols = [F.col(f"__f{i}") for i in range(len(self.features))]
            current = data.withColumn(_P, F.lit(float(base)))
            pending: list[Tree] = []
            for r in range(self.rounds):
                p = F.col(_P)
                for t in pending:
                    p = p + t.expr(cols)
                frame = current.withColumn(_G, p - F.col(_Y))
                tree = self._fit_tree(frame, cols)
                model.trees.append(tree)
                pending.append(tree)
                if len(pending) >= self.checkpoint_every and r + 1 < self.rounds:
                    total = F.col(_P)
                    for t in pending:
                        total = total + t.expr(cols)
                    current = current.withColumn(_P, total).checkpoint()
                    pending = []
            return model
        finally:
            data.unpersist()

    def _fit_tree(self, frame: DataFrame, cols: list[Column]) -> Tree:
        tree = Tree()
        active = {0}
        node_expr: Column = F.lit(0)
        n = len(self.features)
        for level in range(self.depth):
            if not active:
                break
            rows = frame.withColumn(_NODE, node_expr).where(F.col(_NODE).isin(sorted(active)))
            hist = gradient_histogram(rows, n).persist()
            if self._edges is None:
                self._edges = value_edges(hist, self.buckets)
            try:
                splits, node_totals = best_splits(hist, self.lam, self._edges)
            finally:
                hist.unpersist()
            next_active = set()
            for node in sorted(active):
                s = splits.get(node)
                if s is None or not s["score"] / 2.0 > self.gamma:
                    G, H = node_totals[node]
                    tree.leaves[node] = -self.eta * G / (H + self.lam)
                    continue
                left, right = 2 * node + 1, 2 * node + 2
                tree.nodes[node] = SplitNode(int(s["feature"]), float(s["threshold"]), bool(s["missing_left"]), float(s["score"]), left, right)
                if level + 1 == self.depth:
                    tree.leaves[left] = -self.eta * s["GL"] / (s["HL"] + self.lam)
                    tree.leaves[right] = -self.eta * s["GR"] / (s["HR"] + self.lam)
                else:
                    next_active |= {left, right}
            node_expr = _route(tree, cols)
            active = next_active
        return tree


def _route(tree: Tree, cols: list[Column], node: int = 0) -> Column:
    """Node id a row reaches in a partly grown tree."""
    if node not in tree.nodes:
        return F.lit(node)
    s = tree.nodes[node]
    go_left = F.coalesce(cols[s.feature] <= F.lit(s.threshold), F.lit(s.missing_left))
    return F.when(go_left, _route(tree, cols, s.left)).otherwise(_route(tree, cols, s.right))


class RegularisedTrees(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """The same objective over an ``array<double>`` column and quantile thresholds, as a stage that is saved with its pipeline.

    ``settings`` are those of :class:`Growth`, and ``max_bins``.
    """

    settings = Param(Params._dummy(), "settings", "JSON object of growth settings", TypeConverters.toString)

    @keyword_only
    def __init__(
        self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction", settings: str = "{}"
    ):
        super().__init__()
        self._setDefault(settings="{}")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "RegularisedTreesModel":
        return self.fit_each(dataset, [json.loads(self.getOrDefault(self.settings))])[0]

    def fit_each(self, dataset: DataFrame, settings: list[dict]) -> list["RegularisedTreesModel"]:
        """One model for each of ``settings``, all grown together over the same rows and bins."""
        bins = {s.get("max_bins", 256) for s in settings}
        if len(bins) > 1:
            raise ValueError("models that grow together share one max_bins")
        growth = [Growth.of({k: v for k, v in s.items() if k != "max_bins"}) for s in settings]
        fitted = fit_ensembles(dataset, self.getFeaturesCol(), self.getLabelCol(), growth, *bins)
        return [self._copyValues(RegularisedTreesModel(trees=f.to_json())).set_settings(s) for f, s in zip(fitted, settings)]


class RegularisedTreesModel(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    settings = Param(Params._dummy(), "settings", "JSON object of the settings it was fitted with", TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "the fitted trees as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, trees: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def set_settings(self, settings: dict) -> "RegularisedTreesModel":
        return self._set(settings=json.dumps(settings))

    def ensemble(self) -> FlatTrees:
        return FlatTrees.from_json(self.getOrDefault(self.trees))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getPredictionCol(), self.ensemble().prediction(self.getFeaturesCol()))
