"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of vectors with whole components, computed exactly in
residues: for each of a few small primes, both matrices are reduced modulo the prime
and multiplied in float32, where sums this small stay whole. Chinese remaindering
puts the signed scores together. As many primes are used as the longest vectors of
a block need.

Anchors and rows are dealt to groups of bounded size, and every anchor group meets
every row group once, in a task of its own. A task keeps the best ``k`` rows of each
window of scores, so what leaves it does not grow with the rows. A first search finds
the positives, the best rows of the anchor's own label; the second one takes, per
positive, the best rows of other labels within its window.

Rows whose id, label or vector is null, or whose vector holds a null, NaN or infinite
component, take no part. Vectors only meet those of their own length. Repeated rows
count one by one, so a row finds its copies. Ties go to the smaller id. Scores
beyond 2**50 raise an error, as they are no longer exact.
"""

from __future__ import annotations

from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.tables import stored
from farelane.llm.vectors import whole_vector

PRIMES = (251, 241, 239, 233, 229, 227, 223)
SLICE = 1024
"""Components per product: 1024 times the square of half the largest prime is below 2**24, so float32 is exact."""
ANCHORS, ROWS, LEAST_ROWS = 8192, 65536, 1024
"""Most anchors and rows of a group, and the fewest rows that are worth a task."""
TOGETHER = 512


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues from ``-prime // 2`` to ``prime // 2``."""
    return x - prime * np.rint(x / prime)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two matrices of whole numbers."""
    norms = [int((m * m).sum(axis=1).max(initial=0)) + 1 for m in (a, b)]
    bound = isqrt(norms[0] * norms[1]) + 1
    if bound > 1 << 50:
        raise ValueError("scores beyond 2**50 are not exact: scale the vectors down")
    value, weight = np.zeros((len(a), len(b))), 1
    for prime in PRIMES:
        if weight > 2 * bound:
            break
        left, right = (centred(m, prime).astype(np.float32) for m in (a, b))
        slices = range(0, a.shape[1], SLICE)
        residue = sum(centred(left[:, i : i + SLICE] @ right[:, i : i + SLICE].T, prime) for i in slices)
        # The digit that lifts the value known so far to one with this residue as well.
        digit = centred(centred(residue - value, prime) * pow(weight, -1, prime), prime)
        value += weight * digit
        weight *= prime
    return value


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(vectors.combine_chunks().flatten(), np.float64).reshape(len(vectors), -1)


def best_columns(scores_of, n: int, least: np.ndarray, most: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot, column and score of the ``k`` highest scores from ``least`` to ``most`` for each slot; ties go to the first column.

    ``scores_of(start, end)`` gives some columns; NaN takes no part. ``least`` and ``most``
    have a row for each row of scores, and a slot is an element of them. The first steps
    are short, as nearly every score is among the best there.
    """
    floor, slots = least.copy(), np.arange(least.size).reshape(least.shape)
    slot, column, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    start, step = 0, 32
    while start < n:
        scores = scores_of(start, start + step)
        parts = [(slot, column, score)]
        for w in range(least.shape[1]):
            row, at = np.nonzero((scores >= floor[:, w, None]) & (scores <= most[:, w, None]))
            parts.append((slots[row, w], at + start, scores[row, at]))
        slot, column, score = (np.concatenate(x) for x in zip(*parts))
        by = np.lexsort((column, -score, slot))
        slot, column, score = slot[by], column[by], score[by]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        full = rank == k - 1
        floor.flat[slot[full]] = score[full] + 1  # scores are whole, and later columns lose ties
        slot, column, score = slot[rank < k], column[rank < k], score[rank < k]
        start, step = start + step, min(2 * step, 4096)
    return slot, column, score


def _search(k: int, same_label: bool):
    """The best rows of a row group for every window of the anchors of an anchor group."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")
            ids, labels, places = (np.asarray(rows[c]) for c in ("id", "label", "row"))
            vectors = _matrix(rows["vector"])
            for some in (anchors.slice(i, TOGETHER) for i in range(0, len(anchors), TOGETHER)):
                queries, label, own = _matrix(some["vector"]), np.asarray(some["label"])[:, None], np.asarray(some["row"])

                def scores_of(start: int, end: int) -> np.ndarray:
                    scores = exact_products(queries, vectors[start:end])
                    scores[((label == labels[start:end]) != same_label) | (own[:, None] == places[start:end])] = np.nan
                    return scores

                slot, column, score = best_columns(scores_of, len(rows), _matrix(some["least"]), _matrix(some["most"]), k)
                widest = len(some["least"][0])
                found.append((own[slot // widest], slot % widest, ids[column], score))
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(c) for c in columns], names=["row", "window", "found", "score"])

    return run


def best_in_windows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``row`` (of the anchor), ``window``, ``rank``, ``found`` and ``score`` of the ``k`` best rows for each window of scores.

    Both tables have ``row``, ``id``, ``label``, ``vector`` and ``width``; anchors also the arrays
    ``least`` and ``most``, one element for each window, in all of them equally many.
    """
    n, n_anchors = rows.count(), anchors.count()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_groups = max(1, ceil(n / ROWS), min(tasks, ceil(n / LEAST_ROWS)))
    anchor_groups = max(1, ceil(n_anchors / ANCHORS))
    deal = lambda groups: F.pmod(F.xxhash64("row"), F.lit(groups))
    every = lambda groups: F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))
    anchors = anchors.select("*", deal(anchor_groups).alias("a")).select("*", every(row_groups).alias("r")).groupBy("a", "r", "width")
    rows = rows.select("*", deal(row_groups).alias("r")).select("*", every(anchor_groups).alias("a")).groupBy("a", "r", "width")
    found = anchors.cogroup(rows).applyInArrow(_search(k, same_label), "row long, window long, found long, score long")
    order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each positive of every ``every``-th id.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A negative scores at least ``low`` and at
    most ``high`` percent of the positive; components become ``floor(scale * x)``.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), whole_vector("embedding", scale).alias("vector"))
    rows = rows.where("id is not null and label is not null and size(vector) > 0")
    rows = stored(rows.select("*", F.size("vector").alias("width"), F.monotonically_increasing_id().alias("row")), "whole-vectors")
    anchors = stored(rows.where(F.col("id") % every == 0), "anchors")
    anything = anchors.select("*", *[F.array(F.lit(x)).alias(c) for c, x in (("least", float("-inf")), ("most", float("inf")))])
    near = best_in_windows(anything, rows, positives, True)
    near = near.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", F.col("found").alias("id"), "score"))).alias("positives"))
    near = stored(near, "positives")
    share = lambda cut, percent: F.transform("positives", lambda p: cut(p["score"].cast("decimal(20,0)") * percent / 100).cast("double"))
    fill = lambda bounds: F.concat(bounds, F.array_repeat(F.lit(float("nan")), F.lit(positives) - F.size(bounds)))
    windows = near.select("row", fill(share(F.ceil, low)).alias("least"), fill(share(F.floor, high)).alias("most"))
    found = best_in_windows(anchors.join(windows, "row"), rows, negatives, False)
    positive = F.get("positives", F.col("window").cast("int"))
    return found.join(near, "row").join(anchors.select("row", F.col("id").alias("anchor_id")), "row").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("found").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
