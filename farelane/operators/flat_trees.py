"""Regression trees as flat arrays, walked level by level for a whole batch of rows."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

NODE = np.dtype(
    [
        ("feature", np.int32),
        ("threshold", np.float64),
        ("missing_left", np.bool_),
        ("left", np.int32),
        ("right", np.int32),
        ("value", np.float64),
        ("rows", np.int64),
        ("score", np.float64),
        ("step", np.int32),
    ]
)
"""A row goes left where its feature is at most ``threshold``. ``step`` is the place among the tree's splits, 0 for a leaf.

``left`` and ``right`` are places in the array of all nodes, and a leaf's own place on leaves.
"""


@dataclass(frozen=True)
class FlatTrees:
    """An ensemble: a starting score and trees whose values are added to it in order.

    ``roots`` holds where each tree begins in ``nodes``; children come after their parents.
    """

    width: int
    base: float
    roots: np.ndarray
    nodes: np.ndarray

    @cached_property
    def depths(self) -> list[int]:
        """Levels below each root."""
        level = [0] * len(self.nodes)
        for at, (left, right, step) in enumerate(zip(*(self.nodes[c].tolist() for c in ("left", "right", "step")))):
            if step:
                level[left] = level[right] = level[at] + 1
        ends = [*self.roots[1:].tolist(), len(level)]
        return [max(level[a:b]) for a, b in zip(self.roots.tolist(), ends)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Scores of the rows of ``x``, where NaN is missing."""
        feature, threshold, missing_left = (self.nodes[c].copy() for c in ("feature", "threshold", "missing_left"))
        child = np.stack([self.nodes["right"], self.nodes["left"]], axis=1).ravel().astype(np.int64)
        flat, first = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
        gaps = bool(np.isnan(flat).any())
        out = np.full(len(x), self.base)
        for root, depth in zip(self.roots, self.depths):
            at = np.full(len(x), root, np.int64)
            for _ in range(depth):
                value = flat[first + feature[at]]
                left = value <= threshold[at]
                if gaps:
                    left |= np.isnan(value) & missing_left[at]
                at = child[2 * at + left]
            out += self.nodes["value"][at]
        return out

    def prediction(self, features: str | Column) -> Column:
        """Scores of an ``array<double>`` column; a null array counts as all missing."""

        def score(rows: pa.Array) -> pa.Array:
            x = np.asarray(rows.flatten().to_numpy(zero_copy_only=False), np.float64)
            return pa.array(self.predict(x.reshape(len(rows), self.width)))

        features = F.col(features) if isinstance(features, str) else features
        missing = F.array_repeat(F.lit(None).cast("double"), self.width)
        return F.arrow_udf(score, "double")(F.coalesce(features, missing))

    def to_json(self) -> str:
        columns = {name: self.nodes[name].tolist() for name in NODE.names}
        return json.dumps({"width": self.width, "base": self.base, "roots": self.roots.tolist(), **columns})

    @classmethod
    def from_json(cls, text: str) -> FlatTrees:
        d = json.loads(text)
        nodes = np.zeros(len(d["feature"]), NODE)
        for name in NODE.names:
            nodes[name] = d[name]
        return cls(d["width"], d["base"], np.array(d["roots"], np.int64), nodes)

    @classmethod
    def of(cls, width: int, base: float, trees: list[np.ndarray]) -> FlatTrees:
        """Join trees that each number their nodes from 0."""
        roots, parts = [], []
        for tree in trees:
            start = sum(map(len, parts))
            tree = tree.copy()
            tree["left"] += start
            tree["right"] += start
            roots.append(start)
            parts.append(tree)
        return cls(width, base, np.array(roots, np.int64), np.concatenate(parts) if parts else np.zeros(0, NODE))
