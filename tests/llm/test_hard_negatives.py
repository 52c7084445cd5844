"""Hard negatives against all scores computed with Python's whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from farelane.llm.hard_negatives import SLICE, exact_products, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


@pytest.mark.parametrize("size", [0, 1, 7, 1 << 10, 1 << 21])
def test_products_are_exact(size):
    picker = np.random.default_rng(size)
    a, b = (picker.integers(-size, size + 1, (n, 2 * SLICE + 3)).astype(float) for n in (5, 9))
    if size < 1 << 19:
        assert exact_products(a, b).tolist() == (a.astype(np.int64) @ b.astype(np.int64).T).tolist()
    else:
        with pytest.raises(ValueError, match="not exact"):
            exact_products(a, b)


def plain(rows):
    """Results from comparing every anchor with every row."""
    good = [(i, l, [int(np.floor(256 * float(x))) for x in v]) for i, l, v in rows if i is not None and l is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, (id, label, vector) in enumerate(good):
        if id % 100:
            continue
        scores = [(-sum(x * y for x, y in zip(vector, v)), i, l) for r, (i, l, v) in enumerate(good) if r != a and len(v) == len(vector)]
        for p, positive, _ in sorted(s for s in scores if s[2] == label)[:5]:
            fits = sorted(s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p)
            out += [(id, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(fits[:10])]
    return sorted(out)


@pytest.mark.parametrize("n", [0, 4, 2500])
def test_results_match_all_scores(spark, n):
    picker = np.random.default_rng(n)
    rows = [(i, int(picker.integers(3)), picker.normal(0.1, 0.4, 5).astype(np.float32).tolist()) for i in range(n)]
    if n > 100:
        same = rows[3][2]  # a vector that a third of the rows share, and a row that occurs twice
        rows = [(i, l, same if i % 3 == 0 else v) for i, l, v in rows] + [rows[100], rows[201]]
        rows += [(3000, None, same), (3100, 1, None), (3200, 1, [1.0, None, 0.0, 0.0, 0.0]), (3300, 1, [float("nan")] * 5), (None, 1, same), (3400, 1, []), (3500, 1, [0.0] * 5), (3600, 1, [1.0, 2.0])]
    got = hard_negatives(spark.createDataFrame([(*r, "other") for r in rows], SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == plain(rows)
