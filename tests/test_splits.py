"""Exact-size, seeded splits: sizes, disjointness, cover and reproducibility."""

from __future__ import annotations

import math

import pytest

from farelane.operators import splits
from farelane.operators.splits import check_ratios, holdout, split_sizes, three_way_split


@pytest.mark.parametrize("n", [10, 11, 99, 1000, 1001, 34510])
def test_documented_sizes(n):
    train, val, test = split_sizes(n, (0.7, 0.2, 0.1))
    assert test == math.ceil(n / 10) and val == math.ceil(n / 5) and train == n - test - val


@pytest.mark.parametrize("n,sizes", [(10, (3, 6, 1)), (1000, (393, 507, 100)), (100000, (39375, 50625, 10000))])
def test_as_coded_sizes_follow_the_second_holdout(n, sizes):
    # Test takes ceil(n/10); validation takes ceil(0.9/1.6 of the remaining rows).
    assert split_sizes(n, (0.7, 0.2, 0.1), "as_coded") == sizes


@pytest.mark.parametrize("bad", [(0.7, 0.2, 0.2), (-0.1, 0.6, 0.5), (0.5, 0.5)])
def test_bad_ratios_fail(bad):
    with pytest.raises(ValueError):
        check_ratios(bad)


def test_three_way_split_exact_disjoint_and_reproducible(spark):
    n = 5003
    df = spark.range(n).withColumnRenamed("id", "trip_id")
    a = three_way_split(df, seed=42, key=["trip_id"])
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    train, val, test = split_sizes(n)
    assert counts == {"train": train, "validation": val, "test": test}
    assert a.select("trip_id").distinct().count() == n
    b = three_way_split(df.repartition(7), seed=42, key=["trip_id"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = three_way_split(df, seed=7, key=["trip_id"])
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_split_with_repeated_keys_keeps_every_row(spark):
    # Each key appears three times; every copy is still a row of some split.
    df = spark.range(600).selectExpr("id % 200 AS trip_id", "id AS row_no")
    out = three_way_split(df, seed=1, key=["trip_id"])
    assert out.count() == 600
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == dict(zip(["train", "validation", "test"], split_sizes(600)))


def test_holdout_exact_size(spark):
    df = spark.range(1234).withColumnRenamed("id", "trip_id")
    out = holdout(df, test_size=0.25, seed=3, key=["trip_id"])
    assert out.where("is_test").count() == math.ceil(0.25 * 1234)
    assert out.count() == 1234


def _brute_force_labels(df, seed, cuts, rest):
    """(key, label) counts from one global ranking by the seeded digest; for small test frames only."""
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("trip_id").cast("string")))
    rank = F.row_number().over(Window.orderBy(digest)) - 1
    label, total = None, 0
    for name, size in cuts:
        total += size
        label = F.when(rank < total, name) if label is None else label.when(rank < total, name)
    ranked = df.withColumn("split", label.otherwise(rest))
    return sorted(map(tuple, ranked.groupBy("trip_id", "split").count().collect()))


@pytest.mark.parametrize("hot_copies", [0, 1, 3000, 9000])
def test_split_with_one_hot_key_matches_a_global_ranking(spark, hot_copies):
    # Key 7 is repeated so often that its copies straddle a cut; every other key appears once or twice.
    from pyspark.sql import functions as F

    base = spark.range(4000).selectExpr("id % 2600 AS trip_id", "id AS row_no")
    hot = spark.range(hot_copies).selectExpr("CAST(7 AS BIGINT) AS trip_id", "id + 100000 AS row_no")
    df = base.unionByName(hot).repartition(5)
    n = df.count()
    train, val, test = split_sizes(n)
    out = three_way_split(df, seed=42, key=["trip_id"])
    got = sorted(map(tuple, out.groupBy("trip_id", "split").count().collect()))
    assert got == _brute_force_labels(df, 42, [("test", test), ("validation", val)], "train")
    assert out.count() == n
    assert out.where(F.col("row_no").isNull()).count() == 0


def test_no_row_is_lost_behind_a_shuffled_join(spark, tmp_path):
    # One key is repeated across a cut, and adaptive execution may merge the join's partitions differently each time.
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        left = spark.range(60_000).selectExpr("id AS row_no", "IF(id < 40000, 7, id) AS trip_id")
        joined = left.join(spark.range(60_000).selectExpr("id AS row_no", "id % 5 AS other"), "row_no")
        three_way_split(joined, seed=3, key=["trip_id"]).write.parquet(f"{tmp_path}/out")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    out = spark.read.parquet(f"{tmp_path}/out")
    assert out.select("row_no").distinct().count() == out.count() == 60_000
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == dict(zip(["train", "validation", "test"], split_sizes(60_000)))


def test_keys_that_differ_in_microseconds_are_different_keys(spark):
    df = spark.range(1000).selectExpr("1 AS trip_id", "timestamp_micros(id)::timestamp_ntz AS ingest_ts")
    a, b = (three_way_split(x, key=["trip_id", "ingest_ts"]).collect() for x in (df, df.repartition(7)))
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_cuts_are_looked_for_together(spark, monkeypatch):
    passes, count = [], splits._groups
    monkeypatch.setattr(splits, "_groups", lambda *a: passes.append(a) or count(*a))
    monkeypatch.setattr(splits, "_DIGITS", 1)  # short prefixes, so that cuts lie deep
    parts = three_way_split(spark.range(2000), seed=42).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in parts} == {"train": 1400, "validation": 400, "test": 200}
    assert len(passes) <= 5
