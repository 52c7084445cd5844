"""Regularised boosted trees from merged histograms, one Spark job for each step of growth.

The objective is that of :mod:`farelane.operators.boosting`: squared error with an L2
penalty on leaves, and a learned branch for missing values. Thresholds are quantiles.

1. Rows are binned once and stored as blocks: a number for each feature value. Features of
   which at most one differs from 0 in any row, such as one-hot slots, share a column.
2. A tree starts as one leaf. Each job opens the leaves that may be split next: every
   partition adds up the gradients and rows per bin for the smaller child of each such
   leaf, and Spark adds up these arrays. The other child is the parent minus its sibling.
3. The leaf whose split lowers the loss most is split first, up to ``leaves`` leaves and
   ``depth`` levels. Without a limit on leaves this is growth level by level.

Only the arrays reach the Spark driver; their size depends on bins, features and leaves,
not on rows. Gradients are rounded to a power of two at which their sums are exact, so
with the same bins, trees do not depend on how the rows are partitioned.

Several models can grow over the same rows: each job serves them all. The scores so far are
kept in memory with the blocks, so each finished tree is walked once.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from math import ceil, inf, log2

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.time import present
from farelane.operators.flat_trees import NODE, FlatTrees
from farelane.session import scratch_path

BLOCK_CELLS = 1 << 21
"""Feature values in a block of rows."""
REFRESH = 25
"""Trees after which the scores so far are computed anew from the stored blocks, which bounds what a lost executor costs."""
OPENED = 64
"""Leaves opened by one job at most."""
_ALL = (1 << 64) - 1
DIRECT = 1 << 17
"""Slots times partitions up to which all sums go straight to the Spark driver, 128 MB at most."""


@dataclass(frozen=True)
class Growth:
    """Settings of one model.

    ``directions`` maps a feature to 1 (scores never fall as it grows) or -1 (never
    rise); features may be counted from the end, as in -1 for the last one.
    ``first_eta`` is the learning rate of the first tree, where it has one of its own.
    """

    rounds: int = 100
    depth: int | None = 6
    leaves: int | None = None
    eta: float = 0.3
    lam: float = 1.0
    gamma: float = 0.0
    directions: dict[int, int] = field(default_factory=dict)
    first_eta: float | None = None

    @classmethod
    def of(cls, settings: dict) -> Growth:
        """From settings that went through JSON, where keys are text."""
        return cls(**settings | {"directions": {int(f): d for f, d in settings.get("directions", {}).items()}})


class Bins:
    """Where each feature's values fall among its edges. A feature's first slot is for missing values."""

    def __init__(self, edges: list[list[float]]):
        self.edges = [np.array(e, np.float64) for e in edges]
        self.first = np.concatenate([[0], np.cumsum([len(e) + 2 for e in edges])]).astype(np.int64)
        self.slots = int(self.first[-1])
        self.kind = np.uint16 if self.slots < 1 << 16 else np.int32
        of = np.repeat(np.arange(len(edges)), np.diff(self.first))
        place = np.arange(self.slots) - self.first[of]
        self.tried = np.flatnonzero((place > 0) & (place <= np.array([len(e) for e in edges])[of]))
        self.feature, self.missing = of[self.tried], self.first[of[self.tried]]

    def slots_of(self, x: np.ndarray) -> np.ndarray:
        out = np.empty(x.shape, self.kind)
        for f, edges in enumerate(self.edges):
            out[:, f] = np.where(np.isnan(x[:, f]), 0, np.searchsorted(edges, x[:, f]) + 1) + self.first[f]
        return out

    def threshold(self, slot: int, feature: int) -> float:
        return float(self.edges[feature][slot - self.first[feature] - 1])


class Columns:
    """Features that share a column of slots.

    ``exclusive[a, b]`` tells that ``a`` and ``b`` never both differ from 0 in a row, and
    ``exclusive[a, a]`` that ``a`` is never missing. A shared column holds the slot of the
    feature that is not 0; if there is none, the slot of 0 of its first feature.
    """

    def __init__(self, bins: Bins, exclusive: np.ndarray):
        self.zero = zero_slots(bins)
        self.members: list[list[int]] = []
        for f in range(len(bins.edges)):
            shared = (m for m in self.members if exclusive[f, f] and exclusive[m, m].all() and exclusive[f, m].all())
            found = next(shared, None)
            if found is None:
                self.members.append([f])
            else:
                found.append(f)
        self.of = np.zeros(len(bins.edges), np.int64)
        for column, m in enumerate(self.members):
            self.of[m] = column
        self.shared = np.array([len(self.members[c]) > 1 for c in self.of])
        self.first, self.slots, self.kind = bins.first, bins.slots, bins.kind

    def joined(self, x: np.ndarray) -> np.ndarray:
        """Slots by column and row, from slots by row and feature."""
        out = np.empty((len(self.members), len(x)), self.kind)
        for column, members in zip(out, self.members):
            column[:] = x[:, members[0]]
            for f in members[1:]:
                np.copyto(column, x[:, f], where=x[:, f] != self.zero[f])
        return out

    def complete(self, sums: np.ndarray) -> np.ndarray:
        """Add what the shared columns leave out: the sums of the rows where a feature is 0."""
        inside = lambda f: sums[:, self.first[f] : self.first[f + 1]].sum(axis=1)
        total = sum(inside(f) for f in self.members[0])
        for f in np.flatnonzero(self.shared):
            sums[:, self.zero[f]] = 0
            sums[:, self.zero[f]] = total - inside(f)
        return sums


def zero_slots(bins: Bins) -> np.ndarray:
    """The slot of the value 0 of each feature."""
    return bins.slots_of(np.zeros((1, len(bins.edges))))[0].astype(np.int64)


def find_columns(blocks: RDD, bins: Bins) -> Columns:
    """Look through all rows for features that can share a column."""
    zero, missing = zero_slots(bins), bins.first[:-1]

    def together(rows: Iterator) -> Iterator[np.ndarray]:
        out = np.zeros((len(zero), len(zero)), bool)
        for row in rows:
            x = np.frombuffer(row["slots"], bins.kind).reshape(-1, len(zero))
            for part in (x[i : i + 16384] for i in range(0, len(x), 16384)):
                other = (part != zero).astype(np.float32)
                both = other.T @ other > 0
                np.fill_diagonal(both, (part == missing).any(axis=0))
                out |= both
        yield out

    return Columns(bins, ~np.logical_or.reduce(blocks.mapPartitions(together).collect()))


@dataclass
class Leaf:
    """A node while its tree grows; ``sums`` holds gradients and rows by slot."""

    gradient: float
    rows: float
    depth: int
    low: float = -inf
    high: float = inf
    sums: np.ndarray | None = None
    split: tuple | None = None
    children: tuple[int, int] | None = None
    step: int = 0


class Tree:
    """One growing tree."""

    def __init__(self, settings: Growth, bins: Bins, columns: Columns, sums: np.ndarray, first: bool):
        self.settings, self.bins, self.columns = settings, bins, columns
        self.eta = settings.first_eta if first and settings.first_eta is not None else settings.eta
        self.directions = {f % len(bins.edges): d for f, d in settings.directions.items()}
        end = bins.first[1]  # every row has a slot of the first feature
        root = Leaf(float(sums[0, :end].sum()), float(sums[1, :end].sum()), 0, sums=sums)
        self.nodes, self.open, self.leaves, self.steps = [root], [], 1, 0
        self._search(0)

    def _weight(self, leaf: Leaf) -> float:
        return min(max(-leaf.gradient / (leaf.rows + self.settings.lam), leaf.low), leaf.high)

    def _search(self, at: int) -> None:
        """Find the best split of a leaf: ties go to the lower feature, the lower threshold, then missing to the right."""
        leaf, bins, lam = self.nodes[at], self.bins, self.settings.lam
        sums = np.cumsum(leaf.sums, axis=1)
        right_missing = sums[:, bins.tried] - sums[:, bins.missing]
        g, n = np.stack([right_missing, right_missing + leaf.sums[:, bins.missing]], axis=-1)
        other_g, other_n = leaf.gradient - g, leaf.rows - n
        with np.errstate(divide="ignore", invalid="ignore"):
            weight, other = (np.clip(-a / (b + lam), leaf.low, leaf.high) for a, b in ((g, n), (other_g, other_n)))
            gain = lambda a, b, w: -(2 * a * w + (b + lam) * w * w)
            before = gain(leaf.gradient, leaf.rows, self._weight(leaf))
            score = gain(g, n, weight) + gain(other_g, other_n, other) - before
        allowed = (n > 0) & (other_n > 0)
        for feature, direction in self.directions.items():
            allowed &= (bins.feature != feature)[:, None] | (direction * (other - weight) >= 0)
        score = np.where(allowed, score, -inf).ravel()
        best = score.max(initial=-inf)
        if best / 2 > self.settings.gamma:
            pick = int(np.argmax(score >= best - 1e-12 * (best + abs(before))))
            slot, left = divmod(pick, 2)
            leaf.split = (float(score[pick]), int(bins.tried[slot]), int(bins.feature[slot]), bool(left), g.flat[pick], n.flat[pick], weight.flat[pick], other.flat[pick])
            self.open.append(at)

    def _divide(self, at: int) -> None:
        """Give a leaf its children, which take over the bounds on its score."""
        leaf = self.nodes[at]
        _, _, feature, _, g, n, weight, other = leaf.split
        left = Leaf(float(g), float(n), leaf.depth + 1, leaf.low, leaf.high)
        right = Leaf(leaf.gradient - left.gradient, leaf.rows - left.rows, leaf.depth + 1, leaf.low, leaf.high)
        middle, direction = (weight + other) / 2, self.directions.get(feature, 0)
        if direction > 0:
            left.high = right.low = middle
        elif direction < 0:
            left.low = right.high = middle
        leaf.children = (len(self.nodes), len(self.nodes) + 1)
        self.nodes += [left, right]

    def grow(self) -> list[int]:
        """Split the best leaves as far as their children are known; then the nodes whose sums are needed to go on."""
        most, deepest = self.settings.leaves or inf, self.settings.depth or inf
        score = lambda at: (self.nodes[at].split[0], -at)
        while self.open and self.leaves < most:
            at = max(self.open, key=score)
            leaf = self.nodes[at]
            if leaf.children is None:
                if self.leaves + 1 < most and leaf.depth + 1 < deepest:
                    break
                self._divide(at)
            self.open.remove(at)
            self.steps += 1
            self.leaves += 1
            leaf.step = self.steps
            for child in leaf.children:
                if self.nodes[child].split is not None:
                    self.open.append(child)
        else:
            return []
        # Leaves below others that wait for their turn are opened ahead, so the jobs of a tree are about as many as its levels.
        ready = [at for at, leaf in enumerate(self.nodes) if leaf.split and leaf.children is None and leaf.depth + 1 < deepest]
        unknown = sorted(ready, key=score, reverse=True)[: int(min(most - self.leaves, OPENED))]
        for at in unknown:
            self._divide(at)
        return [min(self.nodes[at].children, key=lambda c: self.nodes[c].rows) for at in unknown]

    def receive(self, small: int, sums: np.ndarray) -> None:
        parent = next(leaf for leaf in self.nodes if leaf.children and small in leaf.children)
        other = sum(parent.children) - small
        self.nodes[small].sums, self.nodes[other].sums, parent.sums = sums, parent.sums - sums, None
        before = len(self.open)
        for child in parent.children:
            self._search(child)
        del self.open[before:]  # children open when their parent is split

    def route(self, final: bool = False) -> Route:
        """The tree over slots, with all nodes that have children, or only those split for good."""
        split = [leaf.step > 0 if final else leaf.children is not None for leaf in self.nodes]
        low, high, column = (np.zeros(len(split), np.int64) for _ in range(3))
        child = np.repeat(np.arange(len(split)), 2)
        for at, leaf in enumerate(self.nodes):
            if split[at]:
                _, slot, feature, missing_left, *_ = leaf.split
                column[at] = self.columns.of[feature]
                low[at], high[at] = self.bins.first[feature] + (not missing_left), slot
                inside, outside = leaf.children
                if self.columns.shared[feature] and self.columns.zero[feature] <= slot:
                    # Slots of the column's other features mean 0, which goes left: only larger values go right.
                    low[at], high[at] = slot + 1, self.bins.first[feature + 1] - 1
                    inside, outside = outside, inside
                child[2 * at : 2 * at + 2] = outside, inside
        depth = max(leaf.depth + s for leaf, s in zip(self.nodes, split))
        value = np.array([self.eta * self._weight(leaf) for leaf in self.nodes])
        return Route(column, low, high, child, depth, value, self.bins.slots)

    def flat(self) -> np.ndarray:
        """The finished tree, parents before children."""
        order = [0]
        for at in order:
            order += self.nodes[at].children if self.nodes[at].step else ()
        place, out = {at: i for i, at in enumerate(order)}, np.zeros(len(order), NODE)
        for i, at in enumerate(order):
            leaf = self.nodes[at]
            if leaf.step:
                score, slot, feature, missing_left, *_ = leaf.split
                left, right = (place[c] for c in leaf.children)
                out[i] = (feature, self.bins.threshold(slot, feature), missing_left, left, right, 0.0, leaf.rows, score, leaf.step)
            else:
                out[i] = (0, 0.0, False, i, i, self.eta * self._weight(leaf), leaf.rows, 0.0, 0)
        return out


@dataclass(frozen=True)
class Route:
    """A tree over columns of slots: a row takes a node's second child where its slot lies from ``low`` to ``high``."""

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    depth: int
    value: np.ndarray
    slots: int

    def _open_ends(self, columns: int) -> tuple[np.ndarray, np.ndarray]:
        """The leaves, and by column and slot a bit for each leaf that a row with this slot may still reach."""
        met = {0, *self.child[np.repeat(self.child[::2] != np.arange(len(self.value)), 2)].tolist()}
        ends = np.array([at for at in sorted(met) if self.child[2 * at] == at])
        below = [0] * len(self.value)
        for bit, end in enumerate(ends.tolist()):
            below[end] = 1 << bit
        table = np.full((columns, self.slots), (1 << len(ends)) - 1, np.uint64)
        for at in range(len(self.value) - 1, -1, -1):  # children come after their parents
            outside, inside = self.child[2 * at : 2 * at + 2].tolist()
            if outside != at:
                below[at] = below[outside] | below[inside]
                column, low, high = table[self.column[at]], self.low[at], self.high[at] + 1
                column[low:high] &= np.uint64(~below[outside] & _ALL)
                column[:low] &= np.uint64(~below[inside] & _ALL)
                column[high:] &= np.uint64(~below[inside] & _ALL)
        return ends, table

    def walk(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row. Up to 64 leaves are told apart by one look at each column, whatever the depth."""
        if self.depth > 1 and len(self.value) < 128 and len(x) <= 16:
            ends, table = self._open_ends(len(x))
            at = np.empty(x.shape[1], np.int64)
            for i in range(0, len(at), 16384):
                left = table[0].take(x[0, i : i + 16384])
                for column, slots in zip(table[1:], x[1:, i : i + 16384]):
                    left &= column.take(slots)
                # One bit is left, and the exponent of a power of two is its place.
                at[i : i + 16384] = ends.take((left.astype(np.float64).view(np.int64) >> 52) - 1023)
            return at
        flat, at = x.ravel(), np.zeros(x.shape[1], np.int64)
        start = self.column * x.shape[1]
        for i in range(0, len(at) if self.depth else 0, 16384):  # keeps the steps in the processor's cache
            part = at[i : i + 16384]
            row = np.arange(i, i + len(part))
            for _ in range(self.depth):
                slot = flat.take(start.take(part) + row)
                inside = (slot >= self.low.take(part)) & (slot <= self.high.take(part))
                part[:] = self.child.take(2 * part + inside)
        return at


@dataclass(frozen=True)
class Ask:
    """What a job adds up for one model: the slots of rows that reach ``nodes``."""

    tree: Route | None
    nodes: list[int]
    unit: float


def _sums(x: np.ndarray, gradient: np.ndarray, place: np.ndarray | None, groups: int, slots: int) -> np.ndarray:
    """Gradients and rows by group and slot, for the rows that have a place among the groups."""
    out = np.zeros((2, groups * slots))
    if place is not None:
        rows = np.flatnonzero(place >= 0)
        x, gradient, place = x[:, rows], gradient[rows], place[rows] * slots
    for column in x:
        at = column.astype(np.int64) if place is None else column + place
        out[0] += np.bincount(at, gradient, groups * slots)
        out[1] += np.bincount(at, minlength=groups * slots)
    return out.reshape(2, groups, slots).swapaxes(0, 1)


@cache
def _set_modules_aside() -> None:
    """Take what is loaded by now out of garbage collection, once in each Python worker.

    A worker collects garbage after every task. Going through all loaded modules takes longer than adding up a small block.
    """
    gc.collect()
    gc.freeze()


def _add_up(asks: list[Ask | None], slots: int):
    """Sums by model and node over a partition of blocks."""

    def run(blocks: Iterator[tuple]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        _set_modules_aside()
        sums = [np.zeros((len(a.nodes), 2, slots)) if a else None for a in asks]
        for x, label, scores in blocks:
            for ask, total, score in zip(asks, sums, scores):
                if ask is None:
                    continue
                gradient = np.rint((score - label) / ask.unit) * ask.unit
                place = None
                if ask.tree:
                    of = np.full(len(ask.tree.value), -1)
                    of[ask.nodes] = np.arange(len(ask.nodes))
                    place = of[ask.tree.walk(x)]
                total += _sums(x, gradient, place, len(ask.nodes), slots)
        for m, ask in enumerate(asks):
            yield from (((m, node), s) for node, s in zip(ask.nodes, sums[m])) if ask else ()

    return run


def _merged(sums: RDD, cells: int) -> dict[tuple[int, int], np.ndarray]:
    """The sums over all partitions. Where they are large or many, they are added up by node before they reach the driver."""
    if cells > DIRECT:
        sums = sums.reduceByKey(np.add)
    total: dict[tuple[int, int], np.ndarray] = {}
    for key, found in sums.collect():
        total[key] = total[key] + found if key in total else found
    return total


def _scored(trees: list[list[Route]]):
    """A block with the values of ``trees`` added to its scores."""

    def run(block: tuple) -> tuple:
        x, label, scores = block
        scores = scores.copy()
        for score, own in zip(scores, trees):
            for tree in own:
                score += tree.value.take(tree.walk(x))
        return x, label, scores

    return run


def _unscored(columns: Columns, width: int, models: int, base: float):
    """A stored block as slots by column, labels, and each model's starting scores."""

    def run(row) -> tuple:
        x, label = np.frombuffer(row["slots"], columns.kind).reshape(-1, width), np.frombuffer(row["label"])
        return columns.joined(x), label, np.full((models, len(x)), base)

    return run


def _blocks(width: int, bins: Bins):
    most = max(1, BLOCK_CELLS // width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, labels, size = [], [], 0

        def block() -> pa.RecordBatch:
            columns = [np.concatenate(slots).tobytes(), np.concatenate(labels).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], names=["slots", "label"])

        for batch in batches:
            x = np.asarray(batch["features"].flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, width)
            slots.append(bins.slots_of(x))
            labels.append(np.asarray(batch["label"], np.float64))
            size += len(x)
            if size >= most:
                yield block()
                slots, labels, size = [], [], 0
        if size:
            yield block()

    return run


def quantile_bins(rows: DataFrame, width: int, bins: int) -> Bins:
    """Up to ``bins - 1`` quantiles of each element of the array column ``features``, all from one pass.

    Elements that are 0 or 1 in every row, such as one-hot slots, are left out of it: their edges are 0 and 1.
    """
    shares = F.expr(f"array({', '.join(f'{k / bins!r}D' for k in range(1, bins))})")  # one call for all features
    value = lambda i: F.nanvl(F.get("features", F.lit(i)), F.lit(None))
    flag = lambda i: F.every(F.coalesce(value(i).isin(0.0, 1.0), F.lit(False))).alias(f"f{i}")
    edges = {i: [0.0, 1.0] for i, only in enumerate(rows.agg(*map(flag, range(width))).first()) if only}
    others = [i for i in range(width) if i not in edges]
    if others:
        found = rows.agg(*[F.percentile_approx(value(i), shares, 10 * bins).alias(f"e{i}") for i in others]).first()
        edges |= {i: sorted(set(e or [])) for i, e in zip(others, found)}
    return Bins([edges[i] for i in range(width)])


def fit_ensembles(df: DataFrame, features: str, label: str, settings: list[Growth], bins: int = 256) -> list[FlatTrees]:
    """One ensemble for each of ``settings``, from the same rows. Rows without a label are left out."""
    spark = df.sparkSession
    rows = df.where(present(label)).select(F.col(features).alias("features"), F.col(label).cast("double").alias("label"))
    total = F.sum(F.col("label").cast("decimal(38,12)"))  # exact, whatever the order of the rows
    n, total, low, high, width = rows.agg(F.count(F.lit(1)), total, F.min("label"), F.max("label"), F.max(F.size("features"))).first()
    if not n:
        raise ValueError("no labelled rows to fit on")
    base = float(total) / n
    rows = rows.withColumn("features", F.coalesce("features", F.array_repeat(F.lit(None).cast("double"), width)))
    edges = quantile_bins(rows, width, bins)
    path = scratch_path(spark, "binned-rows")
    rows.mapInArrow(_blocks(width, edges), "slots binary, label binary").write.parquet(path)
    blocks = spark.read.schema("slots binary, label binary").parquet(path)

    stored = blocks.rdd
    partitions, columns = stored.getNumPartitions(), find_columns(stored, edges)
    start = stored.map(_unscored(columns, width, len(settings), base))
    done: list[list[Route]] = [[] for _ in settings]
    flat: list[list[np.ndarray]] = [[] for _ in settings]
    reach = [max(high - base, base - low)] * len(settings)  # no gradient is larger
    state: RDD | None = None
    for r in range(max(s.rounds for s in settings)):
        before = state
        if r % REFRESH == 0:
            state = start.map(_scored(done))
        else:
            state = before.map(_scored([trees[r - 1 : r] for trees in done]))
        state.persist(StorageLevel.MEMORY_AND_DISK)
        grown: list[Tree | None] = [None] * len(settings)
        nodes = [[0] if r < s.rounds else [] for s in settings]
        while any(nodes):
            units = [2.0 ** (ceil(log2(x * n)) - 52) if x else 1.0 for x in reach]
            asks = [Ask(tree and tree.route(), own, unit) if own else None for tree, own, unit in zip(grown, nodes, units)]
            for (m, node), found in _merged(state.mapPartitions(_add_up(asks, edges.slots)), partitions * edges.slots).items():
                found = columns.complete(found)
                if grown[m] is None:
                    grown[m] = Tree(settings[m], edges, columns, found, r == 0)
                else:
                    grown[m].receive(node, found)
            if before is not None:
                before.unpersist()
                before = None
            nodes = [tree.grow() if own else [] for tree, own in zip(grown, nodes)]
        for m, tree in enumerate(grown):
            if tree is not None:
                done[m].append(tree.route(final=True))
                flat[m].append(tree.flat())
                reach[m] += float(np.abs(flat[m][-1]["value"]).max())
    if state is not None:
        state.unpersist()
    return [FlatTrees.of(width, base, trees) for trees in flat]
