"""One-hot categories and standard scaling against hand-computed values."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from farelane.operators.encoders import FitTogether, OneHotCategories, StandardScale


def test_one_hot_sorted_values_then_null_slot(spark):
    df = spark.createDataFrame([(3,), (1,), (None,), (3,), (2,)], "h int")
    model = OneHotCategories(inputCol="h", outputCol="v").fit(df)
    assert model.slots() == [1, 2, 3, None]
    out = {r["h"]: r["v"] for r in model.transform(df).collect()}
    assert out[1] == [1.0, 0.0, 0.0, 0.0]
    assert out[3] == [0.0, 0.0, 1.0, 0.0]
    assert out[None] == [0.0, 0.0, 0.0, 1.0]


def test_one_hot_fails_on_unseen_value(spark):
    fit = spark.createDataFrame([(1,), (2,)], "h int")
    model = OneHotCategories(inputCol="h", outputCol="v").fit(fit)
    with pytest.raises((PySparkException, Py4JJavaError)):
        model.transform(spark.createDataFrame([(5,)], "h int")).collect()


def test_standard_scale_population_deviation_and_missing(spark):
    xs = [1.0, 2.0, 3.0, 4.0, None, float("nan")]
    df = spark.createDataFrame([(x, 7.0) for x in xs], "x double, c double")
    model = StandardScale(inputCols=["x", "c"], outputCols=["xs", "cs"]).fit(df)
    stats = {s["column"]: s for s in model.statistics()}
    assert stats["x"]["n"] == 4 and stats["x"]["mean"] == 2.5
    assert math.isclose(stats["x"]["sd"], math.sqrt(1.25))
    assert stats["c"]["sd"] == 0.0 and stats["c"]["scale"] == 1.0
    out = model.transform(df).collect()
    assert math.isclose(out[0]["xs"], (1.0 - 2.5) / math.sqrt(1.25))
    assert out[4]["xs"] is None and out[5]["xs"] is None
    assert all(r["cs"] == 0.0 for r in out)


def test_encoders_fitted_together_equal_those_fitted_alone(spark):
    df = spark.createDataFrame([(3, 1.0, "b"), (None, 4.0, "a"), (1, None, "a"), (3, float("nan"), "c")], "h int, x double, s string")
    encoders = [
        OneHotCategories(inputCol="h", outputCol="hv"),
        StandardScale(inputCols=["x", "h"], outputCols=["xs", "hs"]),
        OneHotCategories(inputCol="s", outputCol="sv"),
    ]
    for rows in (df, df.limit(0)):
        together, alone = FitTogether(encoders).fit(rows).stages, [e.fit(rows) for e in encoders]
        assert [m.slots() for m in together[::2]] == [m.slots() for m in alone[::2]]
        assert together[1].statistics() == alone[1].statistics()
    assert [m.slots() for m in FitTogether(encoders).fit(df).stages[::2]] == [[1, 3, None], ["a", "b", "c"]]
