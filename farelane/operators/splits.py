"""Seeded, exact-size splits that do not depend on partitioning or row order.

Rows are ordered by ``md5('<seed>:' || key)``. A cut in that order is found by
counting rows per digest prefix, then per longer prefix inside the one group the
cut falls in, until that group holds a single key; no row moves for it. Each row
is then labelled by comparing its digest with the cuts: one scan, no join.

Only where a cut falls among the copies of one key are rows told apart by place.
Those copies are written once to the checkpoint folder and numbered there, where
their order is fixed.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.session import checkpoint_dir

_DIGEST = "__split_digest"
_DIGITS = 4
"""Hexadecimal digits by which a prefix grows: at most 65,536 counts reach the Spark driver at once."""
_MICROS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _exact(x: float) -> Fraction:
    return Fraction(str(x))


def check_ratios(ratios: tuple[float, float, float]) -> tuple[Fraction, Fraction, Fraction]:
    """Validate (train, validation, test) ratios: non-negative and summing to 1 within 1e-6."""
    if len(ratios) != 3:
        raise ValueError("expected three ratios (train, validation, test)")
    if any(r < 0 for r in ratios):
        raise ValueError(f"split ratios must be non-negative, got {ratios}")
    if abs(sum(ratios) - 1.0) >= 1e-6:
        raise ValueError(f"split ratios must sum to 1, got {ratios} (sum {sum(ratios)})")
    a, b, c = (_exact(r) for r in ratios)
    return a, b, c


def split_sizes(n: int, ratios: tuple[float, float, float] = (0.7, 0.2, 0.1), mode: str = "documented") -> tuple[int, int, int]:
    """(train, validation, test) row counts for ``n`` rows, in exact fractions.

    ``documented``: test ``ceil(c*n)``, validation ``ceil(b*n)``.
    ``as_coded``: test ``ceil(c*n)``; validation ``ceil((a+b)/(2a+b) * (n - test))``,
    the share a second holdout of ``(a+b)/(a+(a+b))`` gives.
    """
    a, b, c = check_ratios(ratios)
    test = math.ceil(c * n)
    if mode == "documented":
        val = math.ceil(b * n)
    elif mode == "as_coded":
        denom = 2 * a + b
        share = (a + b) / denom if denom else Fraction(0)
        val = math.ceil(share * (n - test))
    else:
        raise ValueError(f"unknown sizing mode {mode!r}")
    train = n - test - val
    return train, val, test


def _key_text(df: DataFrame, key: list[str] | tuple[str, ...] | None) -> Column:
    cols = list(key) if key else df.columns
    if len(cols) == 1:
        return F.coalesce(F.col(cols[0]).cast("string"), F.lit("\u0000"))
    return F.to_json(F.struct(*[F.col(c) for c in cols]), _MICROS)


def _groups(keyed: DataFrame, prefixes: Collection[str] = ("",)) -> list:
    """Rows per digest prefix one step longer than ``prefixes``, in order, and whether it holds a single key."""
    length = len(next(iter(prefixes)))
    longer = F.substring(_DIGEST, 1, length + _DIGITS).alias("prefix")
    counts = (keyed.where(F.substring(_DIGEST, 1, length).isin(*prefixes)) if length else keyed).groupBy(longer)
    return sorted(counts.agg(F.count(F.lit(1)).alias("n"), F.min(_DIGEST).alias("low"), F.max(_DIGEST).alias("high")).collect())


def _find_cuts(keyed: DataFrame, groups: list, sizes: list[int]) -> list[tuple[str | None, int]]:
    """For each size, the digest before which so many rows end, and how many copies of that digest still belong to them.

    All cuts are looked for together, so each longer prefix takes one pass.
    """
    ends: list[tuple[str | None, int]] = [(None, 0)] * len(sizes)
    within = {cut: ("", rows) for cut, rows in enumerate(sizes)}
    while within:
        longer = {}
        for cut, (prefix, rows) in within.items():
            for g in groups:
                if not g["prefix"].startswith(prefix):
                    continue
                if rows < g["n"]:
                    if rows == 0 or g["low"] == g["high"]:
                        ends[cut] = g["low"], rows
                    else:
                        longer[cut] = g["prefix"], rows
                    break
                rows -= g["n"]
        within = longer
        if within:
            groups = _groups(keyed, {prefix for prefix, _ in within.values()})
    return ends


def assign_by_rank(
    df: DataFrame,
    cuts: list[tuple[str, int]],
    rest: str,
    key: list[str] | tuple[str, ...] | None = None,
    seed: int = 42,
    out: str = "split",
) -> DataFrame:
    """Label the first ``cuts[0][1]`` rows of the seeded order ``cuts[0][0]``, the next
    ``cuts[1][1]`` rows ``cuts[1][0]``, and so on; every other row gets ``rest``.

    ``key`` names the columns that identify a row (all columns by default);
    rows with equal keys must be interchangeable copies.
    """
    keyed = _keyed(df, key, seed)
    return _label(keyed, _groups(keyed), cuts, rest, out)


def _keyed(df: DataFrame, key: list[str] | tuple[str, ...] | None, seed: int) -> DataFrame:
    return df.withColumn(_DIGEST, F.md5(F.concat(F.lit(f"{seed}:"), _key_text(df, key))))


def _label(keyed: DataFrame, groups: list, cuts: list[tuple[str, int]], rest: str, out: str) -> DataFrame:
    totals = list(accumulate(size for _, size in cuts))
    ends = [(label, *end) for (label, _), end in zip(cuts, _find_cuts(keyed, groups, totals))]

    def labelled(before) -> Column:
        expr = F.lit(rest)
        for label, digest, copies in reversed(ends):
            expr = F.when(F.lit(True) if digest is None else before(digest, copies), F.lit(label)).otherwise(expr)
        return expr

    divided = sorted({digest for _, digest, copies in ends if copies})
    whole = keyed.where(~F.col(_DIGEST).isin(divided)) if divided else keyed
    result = whole.withColumn(out, labelled(lambda digest, copies: F.col(_DIGEST) < digest))
    for own in divided:
        checkpoint_dir(keyed.sparkSession)
        frozen = keyed.where(F.col(_DIGEST) == own).checkpoint()
        sizes = {r[0]: r[1] for r in frozen.groupBy(F.spark_partition_id()).count().collect()}
        starts = [0]
        for part in range(max(sizes)):
            starts.append(starts[-1] + sizes.get(part, 0))
        # The low 33 bits of the id count the rows of a partition.
        within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        place = F.get(F.lit(starts).cast("array<bigint>"), F.spark_partition_id()) + within
        numbered = frozen.withColumn("__split_place", place)
        numbered = numbered.withColumn(
            out, labelled(lambda digest, copies: F.col("__split_place") < copies if digest == own else F.lit(own < digest))
        )
        result = result.unionByName(numbered.drop("__split_place"))
    return result.drop(_DIGEST)


def three_way_split(
    df: DataFrame,
    ratios: tuple[float, float, float] = (0.7, 0.2, 0.1),
    seed: int = 42,
    key: list[str] | tuple[str, ...] | None = None,
    mode: str = "documented",
    out: str = "split",
) -> DataFrame:
    """Add ``split`` in {'train', 'validation', 'test'} with exact sizes; ratios are checked first."""
    check_ratios(ratios)
    keyed = _keyed(df, key, seed)
    groups = _groups(keyed)
    n = sum(g["n"] for g in groups)
    train, val, test = split_sizes(n, ratios, mode)
    if train <= 0:
        raise ValueError(f"the training split would be empty ({n} rows, ratios {ratios})")
    return _label(keyed, groups, [("test", test), ("validation", val)], "train", out)


def holdout(
    df: DataFrame,
    test_size: float = 0.1,
    seed: int = 42,
    key: list[str] | tuple[str, ...] | None = None,
    out: str = "is_test",
) -> DataFrame:
    """Add boolean ``is_test``, true on exactly ``ceil(test_size * n)`` rows."""
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must be in (0, 1), got {test_size}")
    keyed = _keyed(df, key, seed)
    groups = _groups(keyed)
    k = math.ceil(_exact(test_size) * sum(g["n"] for g in groups))
    tagged = _label(keyed, groups, [("test", k)], "rest", "__holdout")
    return tagged.withColumn(out, F.col("__holdout") == F.lit("test")).drop("__holdout")
