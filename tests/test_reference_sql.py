"""Each report job against its plain-SQL statement, run by DuckDB on the same tables.

Both the regular small table set and the odd-row set (nulls, NaNs, repeated
rows and keys) are checked.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from farelane.plans import registry_reports as RR
from farelane.plans import route_history as RH
from farelane.plans import trip_reports as TR

from compare import assert_same_rows

CASES = [
    ("pickup_weekday", TR.pickup_weekday, TR.PICKUP_WEEKDAY_SQL, ["trip_id", "ingest_ts"]),
    ("pickup_hour", TR.pickup_hour, TR.PICKUP_HOUR_SQL, ["trip_id", "ingest_ts"]),
    ("trip_duration_minutes", TR.trip_duration_minutes, TR.TRIP_DURATION_MINUTES_SQL, ["trip_id", "ingest_ts"]),
    ("trip_features", TR.trip_features, TR.TRIP_FEATURES_SQL, ["trip_id", "ingest_ts"]),
    ("split_sizes", TR.split_sizes, TR.SPLIT_SIZES_SQL, ["mode"]),
    ("unseen_category_check", TR.unseen_category_check, TR.UNSEEN_CATEGORY_CHECK_SQL, ["request_id", "feature"]),
    ("dedupe_trip_deliveries", TR.dedupe_trip_deliveries, TR.DEDUPE_TRIP_DELIVERIES_SQL, ["trip_id"]),
    ("late_arrival_report", TR.late_arrival_report, TR.LATE_ARRIVAL_REPORT_SQL, ["pickup_date"]),
    ("check_training_input", TR.check_training_input, TR.CHECK_TRAINING_INPUT_SQL, ["rule"]),
    ("scaler_statistics", TR.scaler_statistics, TR.SCALER_STATISTICS_SQL, ["column"]),
    ("category_vocabulary", TR.category_vocabulary, TR.CATEGORY_VOCABULARY_SQL, ["feature", "slot"]),
    ("route_history_features", RH.route_history_features, RH.ROUTE_HISTORY_FEATURES_SQL, ["trip_id", "ingest_ts"]),
    ("resolve_alias", RR.resolve_alias, RR.RESOLVE_ALIAS_SQL, ["name", "alias"]),
    ("alias_history", RR.alias_history, RR.ALIAS_HISTORY_SQL, ["seq"]),
    ("latest_version_per_model", RR.latest_version_per_model, RR.LATEST_VERSION_PER_MODEL_SQL, ["name"]),
    ("run_leaderboard", RR.run_leaderboard, RR.RUN_LEADERBOARD_SQL, ["experiment", "rank"]),
    ("experiment_summary", RR.experiment_summary, RR.EXPERIMENT_SUMMARY_SQL, ["experiment"]),
]

TABLES = ["taxi_trips", "ride_requests", "model_runs", "model_versions", "model_aliases"]


def _duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql, key):
    folder = request.getfixturevalue("small_tables" if which == "small" else "odd_tables")
    df = job(spark, folder)
    cols, want = _duckdb_rows(folder, sql)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, want, [cols.index(k) for k in key])


def test_unseen_categories_are_found(spark, tmp_path):
    # Made-up trips seen only at 08:00 and 09:00 on Wednesdays, and requests outside those categories.
    import datetime as dt

    T = dt.datetime
    trips = [
        (1, T(2025, 1, 1, 8, 5), T(2025, 1, 1, 8, 25), 1.0, 9.0, 10001, 10002, T(2025, 1, 1, 10)),
        (2, T(2025, 1, 1, 9, 5), T(2025, 1, 1, 9, 15), 2.0, 12.0, 10001, 10003, T(2025, 1, 1, 10)),
    ]
    requests = [
        (100, 10001, 1.0, T(2025, 1, 1, 8, 30), T(2025, 1, 1, 8, 10), 10002, "app", None),
        (101, 10001, 1.0, T(2025, 1, 2, 23, 30), T(2025, 1, 2, 23, 10), 10002, "web", "late"),
        (102, 10001, 1.0, None, None, 10002, "app", None),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(
        trips,
        "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, "
        "fare_amount double, pickup_zip int, dropoff_zip int, ingest_ts timestamp_ntz",
    ).write.parquet(os.path.join(folder, "taxi_trips.parquet"))
    spark.createDataFrame(
        requests,
        "request_id bigint, pickup_zip int, trip_distance double, tpep_dropoff_datetime timestamp_ntz, "
        "tpep_pickup_datetime timestamp_ntz, dropoff_zip int, channel string, rider_note string",
    ).write.parquet(os.path.join(folder, "ride_requests.parquet"))
    got = sorted(tuple(r) for r in TR.unseen_category_check(spark, folder).collect())
    assert got == [(101, "pickup_dow", 3), (101, "pickup_hour", 23), (102, "pickup_dow", None), (102, "pickup_hour", None)]
    con = duckdb.connect()
    for t in ("taxi_trips", "ride_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet', '*.parquet')}')")
    want = con.execute(TR.UNSEEN_CATEGORY_CHECK_SQL).fetchall()
    assert sorted(want, key=str) == sorted(got, key=str)
