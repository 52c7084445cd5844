"""How document filters overlap: what each one removes in every order, and its fair share.

Every document gets the set of filters that it fails. Their counts per part of the
corpus give ``removed(S)``, what any coalition S of the filters removes together, for
all 32 coalitions. That table answers everything:

- A filter that runs after the filters P removes ``removed(P + filter) - removed(P)``.
- Its Shapley value is its average over all orders. It solves a least squares
  problem: the additive values that come closest to ``removed``, where a coalition of
  s of n filters weighs ``(n - 1) / (C(n, s) * s * (n - s))`` and the values must sum to
  what all filters remove. The normal equations are solved in fractions, for all
  possible tables at once, so shares are exact.

Filters: A under 50 words; B distinct words under 65% of all; C capitals A-Z over 5%
of the code points; D any of ``#$%&*|``; E the same text under a smaller id.

Null texts are empty, and equal to empty ones. Rows without an id have no smaller or
larger ids, so E leaves them and their twins alone. Repeated rows count one by one.
Documents without a source form the part "". Several labels of one document count as
one that has the features of all. An empty table has no parts.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from farelane.llm.tables import read_table

FILTERS = "ABCDE"
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
_INSIDE = bytes(range(0x80, 0xC0))
"""Bytes of UTF-8 that go on with a character."""


def failures(text: bytes) -> int:
    """The filters from A to D that a text fails, as bits."""
    words = text.split()
    points = len(text.translate(None, _INSIDE))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    tests = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * points, len(text.translate(None, MARKS)) < len(text))
    return sum(failed << i for i, failed in enumerate(tests))


def _judge(texts: pa.Array) -> pa.Array:
    texts = [t.as_py() or b"" for t in texts.cast(pa.binary())]
    return pa.StructArray.from_arrays([pa.array(map(failures, texts), pa.int32()), pa.array(map(xxh3_128_digest, texts), pa.binary())], ["failed", "same"])


def shapley_shares(n: int) -> list[list[Fraction]]:
    """For each of n players, its share of the value of every coalition (by bits): Shapley value = sum of share * value."""
    coalitions = range(1, (1 << n) - 1)
    weight = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in coalitions}
    # Minimise sum of weight * (value - sum of shares)^2, where all shares sum to the value of all: one multiplier more.
    rows = []
    for i in range(n):
        left = [sum((w for s, w in weight.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(n)] + [Fraction(1)]
        rows.append(left + [weight.get(s, Fraction(0)) * (s >> i & 1) for s in range(1 << n)])
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(int(s == (1 << n) - 1)) for s in range(1 << n)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n + 1 :] for row in rows[:n]]


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (bits), ``good``, ``toxic`` and the number ``n`` of such documents.

    Equal texts meet by hash. They are counted by part and label first, so a text that
    fills a third of the table is a few rows by then.
    """
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.arrow_udf(_judge, "struct<failed: int, same: binary>")("text").alias("t"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))])
    judged = judged.select("doc_id", "part", "t.*").join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    kind = ["same", "part", "failed", "good", "toxic"]
    # ``first``: the smallest id and how many rows have it, as all of them stay.
    counts = judged.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    named = F.col("doc_id").isNotNull()
    counts = counts.groupBy(*kind).agg(
        F.sum("n").alias("all"), F.coalesce(F.sum(F.when(named, F.col("n"))), F.lit(0)).alias("named"), F.min(F.when(named, F.struct("doc_id", "n"))).alias("first")
    )
    lowest = F.min("first.doc_id").over(Window.partitionBy("same"))
    again = F.col("named") - F.when(F.col("first.doc_id") == lowest, F.col("first.n")).otherwise(0)
    counts = counts.withColumn("again", F.when(F.col("named") > 0, again).otherwise(0))
    alone = F.struct(F.col("failed"), (F.col("all") - F.col("again")).alias("n"))
    both = F.array(alone, F.struct((F.col("failed") + 16).alias("failed"), F.col("again").alias("n")))
    return counts.select("part", "good", "toxic", F.inline(both)).groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))


def removed_by_coalition(counts: DataFrame) -> DataFrame:
    """Per part, arrays of what each coalition of filters removes: of ``all`` documents, the ``good`` and the ``toxic``; and the ``total``."""
    hit = lambda s, rows: F.coalesce(F.sum(F.when((F.col("failed").bitwiseAND(s) != 0) & rows, F.col("n"))), F.lit(0))
    table = lambda rows, name: F.array(*[hit(s, rows) for s in range(1 << len(FILTERS))]).alias(name)
    tables = [table(rows, name) for rows, name in ((F.lit(True), "all"), (F.col("good"), "good"), (F.col("toxic"), "toxic"))]
    return counts.groupBy("part").agg(F.sum("n").alias("total"), *tables)


def audit(removed: DataFrame) -> DataFrame:
    """A row for every part, order of the filters and step, from the tables of :func:`removed_by_coalition`."""
    n = len(FILTERS)
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"order": "".join(FILTERS[j] for j in order), "step": step, "filter": i, "own": 1 << i, "before": before})
            before |= 1 << i
    cases = F.from_json(F.lit(json.dumps(steps)), "array<struct<order: string, step: int, filter: int, own: int, before: int>>")
    shares = [sum((int(share * factorial(n)) * F.col("all")[s] for s, share in enumerate(row) if share), F.lit(0)) for row in shapley_shares(n)]
    rows = removed.select("*", F.array(*shares).alias("shapley")).select("*", F.explode(cases).alias("at"))

    every, own, before = (1 << n) - 1, F.col("at.own"), F.col("at.before")
    lost = lambda table: F.get(table, before.bitwiseOR(own)) - F.get(table, before)
    return rows.select(
        "part",
        F.col("at.order").alias("filter_order"),
        F.col("at.step").alias("step"),
        (F.col("total") - F.get("all", before.bitwiseOR(own))).alias("kept"),
        lost("all").alias("removed"),
        (F.get("all", own) - lost("all")).alias("redundant"),
        (F.get("all", F.lit(every)) - F.get("all", F.lit(every).bitwiseXOR(own))).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.get("shapley", F.col("at.filter")).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all filters over ``documents`` and ``labels``, by source; ``shapley`` is summed over the 120 orders."""
    counts = failed_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return audit(removed_by_coalition(counts))
