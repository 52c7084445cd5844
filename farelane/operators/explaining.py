"""How much each input moved a tree ensemble's prediction (Shapley values over the trees' own branches)."""

from __future__ import annotations

from itertools import product
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.operators.encoders import OneHotCategoriesModel
from farelane.operators.flat_trees import NODE, FlatTrees
from farelane.session import scratch_path


def ensemble_of(regressor: Model) -> FlatTrees:
    """The trees of a fitted regressor of either kind as flat arrays."""
    if not isinstance(regressor, GBTRegressionModel):
        return regressor.ensemble()
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    path = scratch_path(spark, "trees")  # a saved model lists its nodes, parents first
    regressor.write().save(path)
    trees = [np.zeros(n, NODE) for n in (t.numNodes for t in regressor.trees)]
    for tree, node in spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect():
        leaf, at = node["leftChild"] < 0, node["id"]
        value = node["prediction"] * regressor.treeWeights[tree]
        split = (0, 0.0, True, at, at) if leaf else (node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0], True, node["leftChild"], node["rightChild"])
        trees[tree][at] = (*split, value, node["rawCount"], 0.0, 0 if leaf else 1)
    return FlatTrees.of(regressor.numFeatures, 0.0, trees)


def slot_inputs(model: PipelineModel) -> list[str]:
    """The input column that each slot of a fitted fare model's features comes from."""
    out = []
    for encoder in model.stages[1].stages:
        out += [encoder.getInputCol()] * len(encoder.slots()) if isinstance(encoder, OneHotCategoriesModel) else encoder.getInputCols()
    return out


def known_input_scores(trees: FlatTrees, x: np.ndarray, owner: np.ndarray, inputs: int) -> np.ndarray:
    """Scores of the rows of ``x`` for every set of known inputs: one axis of length 2 for each input, then the rows.

    ``owner`` gives the input of each slot. A node that tests an unknown input takes the mean of its branches,
    weighted by the training rows that went each way.
    """
    known = [np.array([False, True]).reshape([2 if i == k else 1 for i in range(inputs)] + [1]) for k in range(inputs)]
    total = np.full([2] * inputs + [len(x)], trees.base)
    ends = [*trees.roots[1:].tolist(), len(trees.nodes)]
    for root, end in zip(trees.roots.tolist(), ends):
        scores: dict[int, np.ndarray] = {}
        for at in range(end - 1, root - 1, -1):
            feature, threshold, missing_left, left, right, value, _, _, step = trees.nodes[at].item()
            if not step:
                scores[at] = np.full([1] * (inputs + 1), value)
                continue
            a, b = scores.pop(left), scores.pop(right)
            share = trees.nodes["rows"][left] / (trees.nodes["rows"][left] + trees.nodes["rows"][right])
            goes_left = (x[:, feature] <= threshold) | (np.isnan(x[:, feature]) & missing_left)
            # An axis stays of length 1 until a node below tests its input.
            scores[at] = np.where(known[owner[feature]], np.where(goes_left, a, b), share * a + (1 - share) * b)
        total += scores[root]
    return total


def effects(scores: np.ndarray) -> np.ndarray:
    """Each input's share of the prediction: the mean change when it becomes known, over all orders of the inputs."""
    inputs = scores.ndim - 1
    out = np.zeros((inputs, scores.shape[-1]))
    for known in product((0, 1), repeat=inputs):
        for i in (i for i in range(inputs) if not known[i]):
            after = (*known[:i], 1, *known[i + 1 :])
            out[i] += factorial(sum(known)) * factorial(inputs - 1 - sum(known)) / factorial(inputs) * (scores[after] - scores[known])
    return out


def explained(trees: FlatTrees, features: str | Column, owners: list[str], inputs: list[str]) -> Column:
    """An array with the score when no input is known, the effect of each of ``inputs``, and the prediction."""
    owner, width = np.array([inputs.index(o) for o in owners]), trees.width

    def run(rows: pa.Array) -> pa.Array:
        x = np.asarray(rows.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(rows), width)
        parts = [np.zeros((0, len(inputs) + 2))]
        for start in range(0, len(x), 1024):  # keeps the intermediate scores in the processor's cache
            scores = known_input_scores(trees, x[start : start + 1024], owner, len(inputs))
            flat = scores.reshape(-1, scores.shape[-1])
            parts.append(np.vstack([flat[0], effects(scores), flat[-1]]).T)
        values = np.concatenate(parts)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], values.ravel())

    return F.arrow_udf(run, "array<double>")(features)
