"""Nearest vectors against all scores, ties and odd vectors included."""

from __future__ import annotations

import numpy as np
import pytest

from farelane.llm.vectors import nearest_vectors


def plain_top(rows, k=5):
    good = [(i, np.floor(256 * np.array(v, float))) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for own, (q, vector) in enumerate(good):
        if q % 50 == 0:
            scores = sorted((-int(v @ vector), i) for place, (i, v) in enumerate(good) if place != own and len(v) == len(vector))
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("n", [0, 3, 1200])
def test_results_match_all_scores(spark, tmp_path, n):
    picker = np.random.default_rng(n)
    rows = [(i, [float(x) for x in picker.normal(size=6)]) for i in range(n)]
    if n > 100:
        same = rows[7][1]  # a vector shared by many rows
        rows = [(i, same if i % 3 == 0 else v) for i, v in rows]
        rows += [(5001, None), (5000, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (5050, [float("nan")] * 6), (5100, [float("inf")] * 6), (None, same), (5150, []), (5200, [0.0] * 6), (5250, [1.0, 2.0])]
        rows += [rows[0], rows[0], (50, [9.0] * 6)]  # repeated rows and a repeated id
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()]
    got = nearest_vectors(spark, str(tmp_path))
    assert [f"{a} {b}" for a, b in got.dtypes] == ["query_id bigint", "rank int", "vec_id bigint", "score bigint"]
    assert sorted(map(tuple, got.collect())) == plain_top(stored)


def test_identical_rows_of_one_id_find_each_other(spark, tmp_path):
    spark.createDataFrame([(0, [1.0, 2.0])] * 2, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in nearest_vectors(spark, str(tmp_path)).collect()] == [(0, 1, 0, 5 * 256 * 256)] * 2
