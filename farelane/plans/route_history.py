"""What was known about a trip's route before its pickup, as inputs for fare and duration models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.functions.time import duration_minutes, present
from farelane.plans.trip_reports import trips
from farelane.sources.tables import DROPOFF, LABEL, PICKUP

ROUTE = ["pickup_zip", "dropoff_zip"]
_SUMS = ["trips", "fares", "fare_rows", "seconds", "timed_rows"]


def _exact(value: Column) -> Column:
    """A decimal, so that what is added and later taken away leaves nothing behind."""
    return F.when(present(value), value.try_cast("decimal(20,8)"))


def _changes(df: DataFrame) -> DataFrame:
    """How each delivery changes the totals of a route, and when.

    A delivery counts from its arrival until the trip's next delivery arrives, which may name another route.
    """
    sent = df.select("trip_id", "ingest_ts", *ROUTE, F.col(LABEL).alias("fare"), (duration_minutes(PICKUP, DROPOFF) * 60).alias("seconds"))
    # From the latest delivery back: the row before tells when a delivery was replaced, and a copy follows its like.
    replaced = F.lag("ingest_ts").over(Window.partitionBy("trip_id").orderBy(F.desc("ingest_ts")))
    steps = F.array(F.struct(F.col("ingest_ts").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign")))
    sent = sent.withColumn("replaced", replaced).where("replaced IS NULL OR replaced != ingest_ts")
    steps = sent.select(*ROUTE, "fare", "seconds", F.inline(steps))
    sign, changes = F.col("sign"), [F.col("sign")]
    for value in (_exact(F.col("fare")), _exact(F.col("seconds"))):
        changes += [F.when(sign > 0, value).otherwise(-value), F.when(value.isNotNull(), sign)]
    known = steps.where("at IS NOT NULL AND pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL")
    return known.select(*ROUTE, "at", *[c.alias(name) for c, name in zip(changes, _SUMS)])


def with_route_history(df: DataFrame) -> DataFrame:
    """``earlier_trips``, ``mean_fare`` and ``mean_duration`` of every row's route, from what had arrived before its pickup.

    Of each trip only the latest delivery that had arrived counts. Rows without a pickup or a zone have no
    earlier trips. Totals are carried from day to day, and within a day from row to row: a busy route is
    spread over as many tasks as it has days, and few totals are carried beside the rows themselves.
    """
    asks = F.col(PICKUP).isNotNull() & F.col("pickup_zip").isNotNull() & F.col("dropoff_zip").isNotNull()
    rows = df.where(asks).select(*ROUTE, F.col(PICKUP).alias("at"), F.struct("trip_id", "ingest_ts").alias("row"))
    timeline = _changes(df).unionByName(rows, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    by_day = timeline.groupBy(*ROUTE, "day").agg(*[F.sum(c).alias(c) for c in _SUMS])
    earlier = Window.partitionBy(*ROUTE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = by_day.select(*ROUTE, "day", *[F.sum(c).over(earlier).alias(f"{c}_before") for c in _SUMS])
    # What arrives at the very moment of a pickup comes after it.
    so_far = Window.partitionBy(*ROUTE, "day").orderBy("at", F.col("row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = timeline.select(*ROUTE, "day", "row", *[F.sum(c).over(so_far).alias(c) for c in _SUMS]).where("row IS NOT NULL")

    number = lambda c: F.coalesce(F.col(c), F.lit(0))
    count, fares, fare_rows, seconds, timed_rows = ((number(c) + number(f"{c}_before")).cast("double") for c in _SUMS)
    mean = lambda total, n: F.when(n > 0, total / n)
    found = within.join(start, [*ROUTE, "day"]).select(
        "row.*", count.cast("long").alias("earlier_trips"), mean(fares, fare_rows).alias("mean_fare"), mean(seconds / 60, timed_rows).alias("mean_duration")
    )
    nothing = df.where(~asks).select("trip_id", "ingest_ts", F.lit(0).cast("long").alias("earlier_trips"))
    return found.unionByName(nothing, allowMissingColumns=True)


def route_history_features(spark: SparkSession, base: str) -> DataFrame:
    """The usual fare and duration of each trip's route, as known before its pickup."""
    return with_route_history(trips(spark, base))


ROUTE_HISTORY_FEATURES_SQL = """
WITH deliveries AS (
    SELECT *, lead(ingest_ts) OVER (PARTITION BY trip_id ORDER BY ingest_ts) AS replaced_at
    FROM (SELECT DISTINCT ON (trip_id, ingest_ts) * FROM taxi_trips)
), numbered AS (
    SELECT row_number() OVER () AS n, * FROM taxi_trips
)
SELECT any_value(t.trip_id) AS trip_id, any_value(t.ingest_ts) AS ingest_ts, count(d.trip_id) AS earlier_trips,
       avg(d.fare_amount) FILTER (NOT isnan(d.fare_amount)) AS mean_fare,
       avg((epoch_us(d.tpep_dropoff_datetime) - epoch_us(d.tpep_pickup_datetime)) / 60e6) AS mean_duration
FROM numbered t LEFT JOIN deliveries d
  ON d.pickup_zip = t.pickup_zip AND d.dropoff_zip = t.dropoff_zip AND d.ingest_ts < t.tpep_pickup_datetime
 AND (d.replaced_at IS NULL OR d.replaced_at >= t.tpep_pickup_datetime)
GROUP BY t.n
"""
