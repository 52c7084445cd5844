"""Exact search for the largest inner products, with KD-trees.

The vectors are cut into shards of ``SHARD_ROWS``, each with a KD-tree of median
splits and tight bounding boxes. Queries travel in blocks. A block meets every
shard; of a tree it opens the boxes with the highest possible score first and
stops where no box can beat the k-th best score so far. That score goes along
from tree to tree, so later trees are mostly skipped where the data allow it.

Vectors that are null or hold a null, NaN or infinite component take no part.
Vectors only meet those of their own length. A query finds every row but its own,
so repeated rows find each other, and each is answered. Empty tables give no rows.
Scores are exact while they stay below 2**53.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.tables import read_table, stored

SHARD_ROWS, LEAF_ROWS, BLOCK_ROWS = 8192, 128, 512
GROUPS, GROUP_SHARDS = 64, 16
"""Shards are dealt to at least ``GROUPS`` groups, and to more where a group would hold over ``GROUP_SHARDS``.

Each query block is sent once to every group.
"""


class Tree:
    """A KD-tree over the rows of a matrix; nodes are slices of the reordered rows."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, places: np.ndarray):
        order, self.nodes, low, high = np.arange(len(rows)), [], [], []
        waiting = [(0, len(rows), -1)]
        while waiting:
            start, end, parent = waiting.pop()
            part = rows[order[start:end]]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            at = len(self.nodes)
            self.nodes.append([start, end, []])
            if parent >= 0:
                self.nodes[parent][2].append(at)
            if end - start > LEAF_ROWS and (high[-1] > low[-1]).any():
                middle = (end - start) // 2
                by = np.argpartition(part[:, np.argmax(high[-1] - low[-1])], middle)
                order[start:end] = order[start:end][by]
                waiting += [(start, start + middle, at), (start + middle, end, at)]
        self.rows, self.ids, self.places = rows[order], ids[order], places[order]
        self.low, self.high = np.stack(low), np.stack(high)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, kth: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(query, id, score) of the k best per query that reach ``kth``, which rises to the k-th best found.

        ``own`` holds the place of each query's own row.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for q, bound in enumerate(bounds):
            best: list[tuple[float, int]] = []  # (score, -id), the worst first
            queue = [(-bound[0], 0)]
            while queue and -queue[0][0] >= kth[q]:
                start, end, children = self.nodes[heapq.heappop(queue)[1]]
                for child in children:
                    heapq.heappush(queue, (-bound[child], child))
                if children:
                    continue
                scores = self.rows[start:end] @ queries[q]
                ids = self.ids[start:end]
                for i in np.flatnonzero((scores >= kth[q]) & (self.places[start:end] != own[q])):
                    item = (scores[i], -int(ids[i]))
                    if len(best) < k:
                        heapq.heappush(best, item)
                    elif item > best[0]:
                        heapq.heapreplace(best, item)
                if len(best) == k:
                    kth[q] = max(kth[q], best[0][0])
            yield from ((q, -i, int(score)) for score, i in best)


def _blocks(rows: DataFrame, most: int) -> DataFrame:
    """Rows ``(id, place, vector)`` packed as matrices of one vector length and at most ``most`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple]] = {}

        def flush(width: int) -> pa.RecordBatch:
            ids, places, rows = zip(*waiting.pop(width))
            columns = [np.array(ids, np.int64), np.array(places, np.int64), np.stack(rows)]
            packed = [pa.array([c.tobytes()], pa.binary()) for c in columns]
            return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), *packed], names=["width", "ids", "places", "rows"])

        for batch in batches:
            values = np.asarray(batch.column(2).flatten(), np.float64)
            ends = np.cumsum(np.asarray(batch.column(2).value_lengths()))
            for *row, vector in zip(*(batch.column(i).to_pylist() for i in (0, 1)), np.split(values, ends[:-1]) if len(ends) else []):
                same = waiting.setdefault(len(vector), [])
                same.append((*row, vector))
                if len(same) == most:
                    yield flush(len(vector))
        for width in list(waiting):
            yield flush(width)

    return rows.select("id", "place", "vector").mapInArrow(run, "width int, ids binary, places binary, rows binary")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best rows for each query; ties go to the smaller id.

    Both tables have a long ``id``, a ``vector`` of doubles with whole values, and a long ``place``,
    by which a query's own row is told from the others.
    """
    number = F.monotonically_increasing_id()
    shards = stored(_blocks(vectors, SHARD_ROWS).withColumn("shard", number), "vector-shards")
    blocks = stored(_blocks(queries, BLOCK_ROWS).withColumn("block", number), "query-blocks")
    groups = max(GROUPS, -(-shards.count() // GROUP_SHARDS))
    shards = shards.withColumn("group", F.pmod(F.xxhash64("shard"), F.lit(groups)))
    blocks = blocks.select("block", "width", F.col("ids").alias("query_ids"), F.col("places").alias("own"), F.col("rows").alias("queries"))
    sent = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached: dict[int, np.ndarray] = {}
        key, tree = b"", None
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                width = row["width"]
                if tree is None or row["places"] != key:
                    key = row["places"]
                    tree = Tree(np.frombuffer(row["rows"]).reshape(-1, width), *(np.frombuffer(b, np.int64) for b in (row["ids"], key)))
                ids, own = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "own"))
                kth = reached.setdefault(row["block"], np.full(len(own), -np.inf))
                found = list(tree.search(np.frombuffer(row["queries"]).reshape(-1, width), own, k, kth))
                q, id, score = np.array(found, np.int64).reshape(-1, 3).T
                columns = [np.full(len(q), row["block"]), q, ids[q], id, score]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["block", "place", "query_id", "vec_id", "score"])

    # Both sides are shuffled: the copies of the query blocks are too many to broadcast.
    met = [df.repartition(groups, "group", "width") for df in (shards, sent)]
    pairs = met[0].join(met[1].hint("merge"), ["group", "width"]).select("block", "width", "query_ids", "own", "queries", "ids", "places", "rows")
    found = pairs.mapInArrow(run, "block long, place long, query_id long, vec_id long, score long")
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_vector(vector: str | Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null for vectors that take no part."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, values)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner product for every 50th embedding."""
    rows = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), whole_vector("embedding").alias("vector"))
    rows = rows.where("id is not null and vector is not null and size(vector) > 0")
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "placed-vectors")
    return top_products(rows, rows.where("id % 50 = 0"))
