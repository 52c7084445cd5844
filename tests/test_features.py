"""Time features on hand-built trips, including odd rows, checked against plain Python."""

from __future__ import annotations

import datetime as dt

from farelane.operators.features import feature_label_projection, trip_features, with_time_features

SCHEMA = (
    "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, fare_amount double, ingest_ts timestamp_ntz"
)
T = dt.datetime


def rows():
    ingest = T(2025, 6, 1)
    return [
        (1, T(2025, 1, 1, 8, 0, 0), T(2025, 1, 1, 8, 1, 30, 600000), 1.0, 5.0, ingest),  # 90.6 s
        (2, T(2025, 3, 9, 1, 50), T(2025, 3, 9, 3, 10), 2.0, 9.0, ingest),  # across a clock change in New York
        (3, T(2025, 5, 4, 23, 59, 59), T(2025, 5, 4, 23, 0), 0.5, None, ingest),  # dropoff before pickup
        (4, None, T(2025, 5, 5, 1, 0), float("nan"), float("nan"), ingest),
        (5, T(2025, 5, 5, 1, 0), None, None, 3.0, ingest),
        (6, T(2025, 5, 5, 1, 0), T(2025, 5, 5, 1, 0), 0.0, 0.0, ingest),
        (6, T(2025, 5, 5, 1, 0), T(2025, 5, 5, 1, 0), 0.0, 0.0, ingest),  # repeated row
    ]


def expected(r):
    trip_id, p, d = r[0], r[1], r[2]
    dow = p.weekday() if p else None
    hour = p.hour if p else None
    dur = (d - p).total_seconds() / 60.0 if p and d else None
    return trip_id, dow, hour, dur


def test_time_features_match_python(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    got = sorted(
        tuple(x) for x in with_time_features(df).select("trip_id", "pickup_dow", "pickup_hour", "trip_duration").collect()
    )
    want = sorted(expected(r) for r in rows())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert (g[3] is None) == (w[3] is None)
        if w[3] is not None:
            assert abs(g[3] - w[3]) < 1e-12


def test_documented_examples(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    out = {r["trip_id"]: r for r in with_time_features(df).collect()}
    assert out[1]["pickup_dow"] == 2  # 2025-01-01 is a Wednesday
    assert abs(out[1]["trip_duration"] - 1.51) < 1e-12
    assert out[2]["trip_duration"] == 80.0  # wall-clock values, no daylight-saving shift
    assert out[3]["trip_duration"] < 0
    assert out[6]["trip_duration"] == 0.0
    assert out[4]["pickup_dow"] is None and out[4]["trip_duration"] is None


def test_zoned_timestamps_keep_their_wall_clock(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    zoned = df.withColumns(
        {c: df[c].cast("timestamp") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")}
    )
    a = sorted(tuple(r) for r in with_time_features(df).select("trip_id", "pickup_hour", "trip_duration").collect())
    b = sorted(tuple(r) for r in with_time_features(zoned).select("trip_id", "pickup_hour", "trip_duration").collect())
    assert a == b


def test_trip_features_drop_timestamps_keep_rows_and_are_repeatable(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    out = trip_features(df)
    assert out.columns == ["trip_id", "trip_distance", "fare_amount", "ingest_ts", "pickup_dow", "pickup_hour", "trip_duration"]
    assert out.count() == len(rows())
    again = trip_features(df)
    assert sorted(map(tuple, out.fillna(-1).collect())) == sorted(map(tuple, again.fillna(-1).collect()))


def test_feature_label_projection(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    out = feature_label_projection(df, "fare_amount")
    assert out.columns == ["trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "ingest_ts", "label"]
    assert out.count() == len(rows())
