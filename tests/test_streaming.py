"""Streaming jobs over a folder of trip files, stopped and restarted on one checkpoint."""

from __future__ import annotations

import datetime as dt

from farelane.streaming.jobs import hourly_fare_stats, read_first_deliveries, start_first_delivery, start_hourly_fare_stats

SCHEMA = (
    "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int, ingest_ts timestamp_ntz"
)
T = dt.datetime


def batches():
    first = [
        (1, T(2025, 1, 1, 8), T(2025, 1, 1, 8, 20), 1.0, 10.0, 10001, 10002, T(2025, 1, 1, 9)),
        (2, T(2025, 1, 1, 8, 30), T(2025, 1, 1, 8, 40), 2.0, None, 10001, 10002, T(2025, 1, 1, 9)),
        (2, T(2025, 1, 1, 8, 30), T(2025, 1, 1, 8, 40), 2.0, None, 10001, 10002, T(2025, 1, 1, 9)),  # copy
        (3, None, T(2025, 1, 1, 9), 0.5, 4.0, 10003, 10002, T(2025, 1, 1, 9, 30)),
        (5, T(2025, 1, 1, 7), T(2025, 1, 1, 7, 30), 3.0, 13.0, 10005, 10001, T(2025, 1, 1, 9, 45)),  # resend, listed first
        (5, T(2025, 1, 1, 7), T(2025, 1, 1, 7, 30), 3.0, 12.0, 10005, 10001, T(2025, 1, 1, 8)),
    ]
    second = [
        (1, T(2025, 1, 1, 8), T(2025, 1, 1, 8, 20), 1.0, 11.0, 10001, 10002, T(2025, 1, 2)),  # corrected resend
        (4, T(2025, 1, 1, 10), T(2025, 1, 1, 10, 5), 0.7, 6.0, 10004, 10002, T(2025, 1, 2)),
        (3, T(2025, 1, 1, 8, 50), T(2025, 1, 1, 9), 0.5, 4.5, 10003, 10002, T(2025, 1, 2)),
        (6, T(2025, 1, 1, 11), None, None, 7.0, 10006, 10002, T(2025, 1, 2, 5)),  # resend, listed first
        (6, T(2025, 1, 1, 11), T(2025, 1, 1, 11, 9), 1.1, 7.0, 10006, 10002, T(2025, 1, 2, 1)),
        (5, T(2025, 1, 1, 7), T(2025, 1, 1, 7, 30), 3.0, 9.0, 10005, 10001, T(2025, 1, 2)),
    ]
    return first, second


def test_first_delivery_survives_restart(spark, tmp_path):
    first, second = batches()
    landing, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(landing)
    start_first_delivery(spark, landing, sink, ck).awaitTermination()
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_first_delivery(spark, landing, sink, ck).awaitTermination()
    got = sorted(tuple(r) for r in read_first_deliveries(spark, sink).collect())
    earliest = {}
    for row in first + second:
        if row[0] not in earliest or row[-1] < earliest[row[0]][-1]:
            earliest[row[0]] = row
    assert got == sorted(earliest.values())


def test_hourly_stats_stream_equals_batch(spark, tmp_path):
    first, second = batches()
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "stats"), str(tmp_path / "ck")
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(landing)
    start_hourly_fare_stats(spark, landing, out, ck).awaitTermination()
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start_hourly_fare_stats(spark, landing, out, ck).awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch = sorted(tuple(r) for r in hourly_fare_stats(spark.createDataFrame(first + second, SCHEMA)).collect())
    assert streamed == batch


def test_pickups_in_the_skipped_hour_keep_their_wall_clock(spark):
    from farelane.streaming.jobs import hourly_counts_watermarked

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:00.25' AS tpep_pickup_datetime")
        got = hourly_counts_watermarked(rows).selectExpr("string(window_start)", "string(window_end)", "trips").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("2025-03-09 02:00:00", "2025-03-09 03:00:00", 1)


def test_a_moved_alias_does_not_change_the_pinned_model(spark, tmp_path):
    import pytest

    from farelane.registry.store import Registry
    from farelane.streaming.jobs import pinned_model_uri

    registry, name = Registry(spark, str(tmp_path / "registry")), "prod.ml.fare"
    for run in ("r1", "r2"):
        (tmp_path / "registry" / "models" / run).mkdir(parents=True)
        registry.record_run(run, "/exp", T(2025, 1, 1), {}, {}, "{}", f"models/{run}")
        registry.set_alias(name, "Champion", registry.publish(run, name)[1]) if run == "r1" else registry.publish(run, name)
    pin = lambda: pinned_model_uri(spark, registry, f"models:/{name}@Champion", str(tmp_path / "ck"))
    assert pin() == f"models:/{name}/1"
    registry.set_alias(name, "Champion", 2)
    assert pin() == f"models:/{name}/1"
    for part in (tmp_path / "ck" / "_pinned_model").glob("part-*"):
        part.write_bytes(b"")  # made unreadable for the test
    with pytest.raises(Exception):
        pin()


def test_a_restarted_stream_keeps_its_model_and_scores_each_trip_once(spark, tmp_path):
    from farelane.plans.training import tracked_training_run
    from farelane.registry.store import Registry
    from farelane.streaming.jobs import start_scoring_stream

    first, second = batches()
    registry, name = Registry(spark, str(tmp_path / "registry")), "prod.ml.fare"
    train = spark.createDataFrame(first + second, SCHEMA).where("fare_amount is not null")
    for trees in (1, 3):
        run = tracked_training_run(spark, registry, train, "/exp", trees=trees, depth=1, regularised=True)
        registry.publish(run.run_id, name)
    registry.set_alias(name, "Champion", 1)
    landing = str(tmp_path / "in")

    def score(stream: str) -> None:
        folders = [str(tmp_path / f"{stream}-{part}") for part in ("out", "checkpoint")]
        start_scoring_stream(spark, landing, registry, f"models:/{name}@Champion", *folders, with_version=True).awaitTermination()

    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(landing)
    score("running")
    registry.set_alias(name, "Champion", 2)
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    score("running")
    score("started-later")
    for stream, version in (("running", 1), ("started-later", 2)):
        rows = spark.read.parquet(str(tmp_path / f"{stream}-out")).collect()
        assert sorted((r["trip_id"], r["ingest_ts"]) for r in rows) == sorted((r[0], r[-1]) for r in first + second)
        assert {r["version"] for r in rows} == {version} and all(r["prediction"] is not None for r in rows)


def test_rows_behind_the_watermark_are_dropped(spark, tmp_path):
    from farelane.streaming.jobs import start_hourly_counts_watermarked

    landing, sink, checkpoint = (str(tmp_path / part) for part in ("in", "out", "checkpoint"))
    for pickup in (T(2025, 1, 1, 8), T(2025, 1, 1, 14), T(2025, 1, 1, 8, 30), T(2025, 1, 1, 13, 30), T(2025, 1, 1, 23)):
        row = (1, pickup, pickup, 1.0, 10.0, 10001, 10002, pickup)
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_hourly_counts_watermarked(spark, landing, sink, checkpoint).awaitTermination()
    got = {r["window_start"].hour: r["trips"] for r in spark.read.parquet(sink).collect()}
    assert got == {8: 1, 13: 1, 14: 1}  # 8:30 came after its hour was final, 13:30 in time; 23:00 is still open
