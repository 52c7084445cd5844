"""Shards: within the limit, never split without need, every row placed."""

from __future__ import annotations

import random

from texts import odd_texts
from pyspark.sql import functions as F

from farelane.llm.sharding import document_shards, hashed, sharded


def test_only_oversized_shards_split(spark):
    picker = random.Random(2)
    # One value repeated 3000 times, and one row over the limit.
    rows = [(i if i > 3000 else 0, picker.randrange(100)) for i in range(9000)] + [(-1, 5000)]
    table = hashed(spark.createDataFrame(rows, "key long, n_bytes long"), "key")
    got = sharded(table, "n_bytes", limit=1000).collect()
    assert sorted((r["key"], r["n_bytes"]) for r in got) == sorted(rows)
    shards = {}
    for r in got:
        shards.setdefault(r["shard"], []).append(r["n_bytes"])
    assert all(sum(x) <= 1000 or len(x) == 1 for x in shards.values())
    assert all(r["shard_bytes"] == sum(shards[r["shard"]]) and r["shard_rows"] == len(shards[r["shard"]]) for r in got)
    for shard in shards:  # what a shard was cut from was too large
        assert not any(other != shard and other.startswith(shard) for other in shards)
        parent = [n for other, x in shards.items() if other.startswith(shard[:-1]) for n in x]
        assert sum(parent) > 1000


def test_odd_rows_and_clashing_names(spark, folder, no_docs):
    assert document_shards(spark, folder).count() == len(odd_texts()) + 2
    assert sharded(hashed(no_docs, "doc_id"), "n_chars").count() == 0
    table = spark.range(5).select("id", F.lit(1).alias("n_bytes"), F.lit("x").alias("shard"), F.lit(8).alias("cell"))
    rows = sharded(hashed(table, "id"), "n_bytes").collect()
    assert {(r["shard"], r["shard_rows"], r["cell"]) for r in rows} == {("", 5, 8)}
