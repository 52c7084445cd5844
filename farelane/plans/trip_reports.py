"""Jobs over the raw trip feed: scans, features, quality checks, splits, encoders and profiles.

Each public function takes a ``SparkSession`` and the folder that holds the
tables (``<folder>/<table>.parquet``) and returns a lazy ``DataFrame``;
only aggregates (counts, category lists, moments) reach the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.time import duration_minutes, nan_to_null, present
from farelane.operators.encoders import FitTogether, OneHotCategories, OneHotCategoriesModel, StandardScale
from farelane.operators.fare_model import feature_stages
from farelane.operators.features import feature_label_projection as _project
from farelane.operators.features import trip_features as _trip_features
from farelane.operators.features import with_time_features
from farelane.operators.splits import holdout, split_sizes as _split_sizes, three_way_split as _three_way
from farelane.operators.stages import FunctionStage
from farelane.plans.training import TRIP_KEY, split_labeled
from farelane.session import scratch_path, table_path
from farelane.sources.tables import DROPOFF, LABEL, PICKUP, TRIP_SIGNATURE, conform, scan
from farelane.sources.tables import load_trip_table as read_trip_table

KEY = list(TRIP_KEY)


def trips(spark: SparkSession, base: str) -> DataFrame:
    return read_trip_table(spark, table_path(base, "taxi_trips"), label=None)


def requests(spark: SparkSession, base: str) -> DataFrame:
    return scan(spark, table_path(base, "ride_requests"))


# -- scans and projections ---------------------------------------------------
def table_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every row and column of taxi_trips, read by path and never collected."""
    return scan(spark, table_path(base, "taxi_trips"))


def load_trip_table(spark: SparkSession, base: str, label: str = LABEL) -> DataFrame:
    """taxi_trips after the trip-schema check, every row unchanged."""
    return read_trip_table(spark, table_path(base, "taxi_trips"), label=label)


def feature_label_projection(spark: SparkSession, base: str, label: str = LABEL) -> DataFrame:
    return _project(trips(spark, base), label)


def trip_features(spark: SparkSession, base: str) -> DataFrame:
    return _trip_features(trips(spark, base))


def pickup_weekday(spark: SparkSession, base: str) -> DataFrame:
    return with_time_features(trips(spark, base)).select(*KEY, "pickup_dow")


def pickup_hour(spark: SparkSession, base: str) -> DataFrame:
    return with_time_features(trips(spark, base)).select(*KEY, "pickup_hour")


def trip_duration_minutes(spark: SparkSession, base: str) -> DataFrame:
    return with_time_features(trips(spark, base)).select(*KEY, "trip_duration")


def function_stage(spark: SparkSession, base: str) -> DataFrame:
    """The trip feature derivation as a stage, saved, reloaded in a new session and applied."""
    stage = FunctionStage.of(_trip_features)
    path = scratch_path(spark, "function-stage")
    stage.save(path)
    fresh = spark.newSession()
    reloaded = FunctionStage.load(path)
    return reloaded.transform(trips(fresh, base))


# -- data quality --------------------------------------------------------------
def training_input_checks(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per data-quality rule, all six rules, in one aggregate pass; rules overlap."""
    rules = {
        "label_missing": ~present(label),
        "pickup_missing": F.col(PICKUP).isNull(),
        "dropoff_missing": F.col(DROPOFF).isNull(),
        "distance_missing": ~present("trip_distance"),
        "duration_negative": F.col(DROPOFF) < F.col(PICKUP),
        "label_negative": F.col(label) < 0,
    }
    counts = df.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in rules.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, rows)").select("rule", F.col("rows").cast("long"))


def check_training_input(spark: SparkSession, base: str) -> DataFrame:
    return training_input_checks(trips(spark, base))


def latest_deliveries(df: DataFrame) -> DataFrame:
    """One row per trip_id: its latest delivery. ``max_by`` combines map-side, so hot keys stay cheap."""
    cols = df.columns
    latest = F.max_by(F.struct(*cols), "ingest_ts")
    return df.groupBy("trip_id").agg(latest.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def dedupe_trip_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """The trips table with one row per trip_id, its latest delivery."""
    return latest_deliveries(trips(spark, base))


def late_arrival_report(spark: SparkSession, base: str, threshold_hours: float = 1.0) -> DataFrame:
    """Per pickup date: rows, rows that arrived more than the threshold after the trip ended, worst delay."""
    df = trips(spark, base)
    end = F.greatest(F.col(PICKUP), F.col(DROPOFF))
    delay_hours = duration_minutes(end, F.col("ingest_ts")) / F.lit(60.0)
    return (
        df.withColumn("__delay", delay_hours)
        .groupBy(F.to_date(F.col(PICKUP)).alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("__delay") > F.lit(float(threshold_hours)), F.lit(1))).alias("late_rows"),
            F.max("__delay").alias("max_delay_hours"),
        )
    )


# -- profiles ------------------------------------------------------------------
QUANTILE_PS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _quantiles(df: DataFrame, columns: list[str], ps: list[float], accuracy: int) -> DataFrame:
    """Per column: exact present count and ``percentile_approx`` at ``ps``, one aggregate pass."""
    aggs = []
    for i, c in enumerate(columns):
        x = nan_to_null(c)
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, list(ps), accuracy).alias(f"q{i}")]
    found = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("n"), F.col(f"q{i}").alias("q")) for i, c in enumerate(columns)]
    each = df.agg(*aggs).select(F.explode(F.array(*found)).alias("c"))
    values = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("c.q").alias("v"))
    return each.select("c.column", "c.n", F.posexplode(values).alias("k", "z")).select(
        "column", "k", F.col("z.p").alias("p"), F.col("z.v").alias("value"), "n"
    )


def fare_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles (rank error at most 0.0001 n) of fare, distance and duration."""
    df = with_time_features(trips(spark, base))
    q = _quantiles(df, ["fare_amount", "trip_distance", "trip_duration"], list(QUANTILE_PS), 10_000)
    return q.select("column", "p", "value", F.col("n").cast("long"))


def quantile_bin_edges(spark: SparkSession, base: str, bins: int = 256) -> DataFrame:
    """Edges k = 1 .. bins-1 cutting distance and duration into ``bins`` quantile bins."""
    df = with_time_features(trips(spark, base))
    ps = [k / bins for k in range(1, bins)]
    q = _quantiles(df, ["trip_distance", "trip_duration"], ps, 10_000)
    return q.select(F.col("column").alias("feature"), (F.col("k") + 1).cast("int").alias("k"), F.col("value").alias("edge"))


def distinct_trips_per_zone_approx(spark: SparkSession, base: str) -> DataFrame:
    """Rows and approximate distinct trips per pickup zone (HyperLogLog++, 1% relative deviation).

    The sketch merges map-side, so the zone holding a tenth of all rows
    ships one small sketch per task rather than its rows.
    """
    return (
        trips(spark, base)
        .groupBy("pickup_zip")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("trip_id", 0.01).cast("long").alias("trips_estimate"))
    )


def _profile(df: DataFrame, source: str, features: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(features):
        x = nan_to_null(F.col(f).cast("double"))
        aggs += [
            F.count(F.when(~present(F.col(f).cast("double")), F.lit(1))).alias(f"miss{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_pop(x).alias(f"sd{i}"),
        ]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{f}', miss{i}, mean{i}, sd{i}" for i, f in enumerate(features))
    return row.selectExpr(
        "rows", f"stack({len(features)}, {stack}) as (feature, missing, mean, sd)"
    ).select("feature", F.lit(source).alias("source"), "rows", F.col("missing").cast("long"), "mean", "sd")


def feature_drift_requests_vs_trips(spark: SparkSession, base: str) -> DataFrame:
    """Rows, missing values, mean and population deviation of each model input, trips against requests."""
    features = ["trip_distance", "trip_duration", "pickup_hour"]
    t = with_time_features(trips(spark, base))
    r = with_time_features(requests(spark, base))
    return _profile(t, "trips", features).unionByName(_profile(r, "requests", features))


# -- splits --------------------------------------------------------------------
def holdout_split(spark: SparkSession, base: str, test_size: float = 0.1, seed: int = 42) -> DataFrame:
    return holdout(trips(spark, base), test_size=test_size, seed=seed, key=KEY).select(*KEY, "is_test")


def three_way_split(spark: SparkSession, base: str, ratios=(0.7, 0.2, 0.1), seed: int = 42) -> DataFrame:
    return _three_way(trips(spark, base), ratios, seed, key=KEY).select(*KEY, "split")


def three_way_split_as_coded(spark: SparkSession, base: str, ratios=(0.7, 0.2, 0.1), seed: int = 42) -> DataFrame:
    return _three_way(trips(spark, base), ratios, seed, key=KEY, mode="as_coded").select(*KEY, "split")


def split_sizes(spark: SparkSession, base: str, ratios=(0.7, 0.2, 0.1)) -> DataFrame:
    """Row counts per split under both sizing modes; the ratios are checked before the count."""
    _split_sizes(0, ratios)
    n = trips(spark, base).count()
    rows = [(mode, *_split_sizes(n, ratios, mode)) for mode in ("documented", "as_coded")]
    return spark.createDataFrame(rows, "mode string, train_rows bigint, validation_rows bigint, test_rows bigint")


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    """Label summary per split of the labeled trips."""
    s = split_labeled(trips(spark, base))
    y = F.col(LABEL)
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(y).alias("mean_fare"),
        F.stddev_pop(y).alias("sd_fare"),
        F.min(y).alias("min_fare"),
        F.max(y).alias("max_fare"),
    )


# -- encoders ------------------------------------------------------------------
def _fitted_categories(df: DataFrame) -> list[OneHotCategoriesModel]:
    """The hour and weekday encoders, fitted in one pass."""
    columns = ("pickup_hour", "pickup_dow")
    return FitTogether([OneHotCategories(inputCol=c, outputCol=f"{c}_onehot") for c in columns]).fit(df).stages


def one_hot_hour(spark: SparkSession, base: str) -> DataFrame:
    df = with_time_features(trips(spark, base))
    enc = OneHotCategories(inputCol="pickup_hour", outputCol="hour_onehot").fit(df)
    return enc.transform(df).select(*KEY, "hour_onehot")


def one_hot_weekday(spark: SparkSession, base: str) -> DataFrame:
    df = with_time_features(trips(spark, base))
    enc = OneHotCategories(inputCol="pickup_dow", outputCol="dow_onehot").fit(df)
    return enc.transform(df).select(*KEY, "dow_onehot")


def category_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The slots the hour and weekday encoders learn, in slot order."""
    models = _fitted_categories(with_time_features(trips(spark, base)))
    rows = [(model.getInputCol(), slot, value) for model in models for slot, value in enumerate(model.slots())]
    return spark.createDataFrame(rows, "feature string, slot int, value int")


def unseen_category_check(spark: SparkSession, base: str) -> DataFrame:
    """Ride requests whose pickup hour or weekday the trip-fitted encoders never saw."""
    req = with_time_features(requests(spark, base))
    parts = []
    for model in _fitted_categories(with_time_features(trips(spark, base))):
        column, values = model.getInputCol(), model.values()
        c = F.col(column)
        seen = c.isin(values) if values else F.lit(False)
        if model.getOrDefault(model.nullSlot):
            seen = seen | c.isNull()
        seen = F.coalesce(seen, F.lit(False))
        parts.append(req.where(~seen).select("request_id", F.lit(column).alias("feature"), c.cast("int").alias("value")))
    return parts[0].unionByName(parts[1])


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature stages fitted and applied on all trips: the 33-slot ``features`` array."""
    df = trips(spark, base)
    model = Pipeline(stages=feature_stages()).fit(df)
    return model.transform(df).select(*KEY, "features")


def feature_stages_fit_on_train(spark: SparkSession, base: str) -> DataFrame:
    """Feature stages fitted on train rows only, applied unchanged to validation and test rows."""
    s = split_labeled(trips(spark, base))
    model = Pipeline(stages=feature_stages()).fit(s.where(F.col("split") == "train"))
    held = s.where(F.col("split") != "train")
    return model.transform(held).select(*KEY, "split", "features")


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    df = with_time_features(trips(spark, base))
    model = StandardScale(inputCols=["trip_distance", "trip_duration"], outputCols=["distance_scaled", "duration_scaled"]).fit(df)
    return model.transform(df).select(*KEY, "distance_scaled", "duration_scaled")


def scaler_statistics(spark: SparkSession, base: str) -> DataFrame:
    df = with_time_features(trips(spark, base))
    model = StandardScale(inputCols=["trip_distance", "trip_duration"], outputCols=["a", "b"]).fit(df)
    rows = [(s["column"], s["n"], s["mean"], s["sd"], s["scale"]) for s in model.statistics()]
    return spark.createDataFrame(rows, "column string, n bigint, mean double, sd double, scale double")


def signature_conform(spark: SparkSession, base: str) -> DataFrame:
    """ride_requests conformed to the fare model's input signature, request_id first."""
    return conform(requests(spark, base), TRIP_SIGNATURE, keep=["request_id"])


# -- reference SQL ---------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect) over the tables
# registered as views under their names; the tests compare the jobs with them.

PICKUP_WEEKDAY_SQL = """
SELECT trip_id, ingest_ts, CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS pickup_dow
FROM taxi_trips
"""

PICKUP_HOUR_SQL = """
SELECT trip_id, ingest_ts, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
FROM taxi_trips
"""

TRIP_DURATION_MINUTES_SQL = """
SELECT trip_id, ingest_ts,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS trip_duration
FROM taxi_trips
"""

TRIP_FEATURES_SQL = """
SELECT trip_id, trip_distance, fare_amount, pickup_zip, dropoff_zip, ingest_ts,
       CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS pickup_dow,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS trip_duration
FROM taxi_trips
"""

# Default ratios (0.7, 0.2, 0.1): test ceil(n/10); validation ceil(n/5) as documented,
# ceil(9/16 * (n - test)) as coded; integer ceilings as (a + b - 1) // b.
SPLIT_SIZES_SQL = """
WITH c AS (SELECT count(*) AS n, (count(*) + 9) // 10 AS test FROM taxi_trips)
SELECT 'documented' AS mode, n - test - (n + 4) // 5 AS train_rows, (n + 4) // 5 AS validation_rows, test AS test_rows FROM c
UNION ALL
SELECT 'as_coded', n - test - (9 * (n - test) + 15) // 16, (9 * (n - test) + 15) // 16, test FROM c
"""

UNSEEN_CATEGORY_CHECK_SQL = """
WITH learned AS (
  SELECT DISTINCT 'pickup_hour' AS feature, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS value FROM taxi_trips
  UNION
  SELECT DISTINCT 'pickup_dow', CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) FROM taxi_trips
), asked AS (
  SELECT request_id, 'pickup_hour' AS feature, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS value FROM ride_requests
  UNION ALL
  SELECT request_id, 'pickup_dow', CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) FROM ride_requests
)
SELECT a.request_id, a.feature, a.value
FROM asked a
WHERE NOT EXISTS (SELECT 1 FROM learned l WHERE l.feature = a.feature AND l.value IS NOT DISTINCT FROM a.value)
"""

DEDUPE_TRIP_DELIVERIES_SQL = """
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount,
       pickup_zip, dropoff_zip, ingest_ts
FROM taxi_trips
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ingest_ts DESC) = 1
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         (epoch_us(ingest_ts) - epoch_us(CASE WHEN tpep_pickup_datetime IS NULL THEN tpep_dropoff_datetime
                                              WHEN tpep_dropoff_datetime IS NULL THEN tpep_pickup_datetime
                                              ELSE greatest(tpep_pickup_datetime, tpep_dropoff_datetime) END)) / 3600e6 AS delay
  FROM taxi_trips
)
SELECT pickup_date, count(*) AS rows, count(*) FILTER (WHERE delay > 1.0) AS late_rows, max(delay) AS max_delay_hours
FROM t GROUP BY pickup_date
"""

CHECK_TRAINING_INPUT_SQL = """
SELECT 'label_missing' AS rule, count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS rows FROM taxi_trips
UNION ALL SELECT 'pickup_missing', count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) FROM taxi_trips
UNION ALL SELECT 'dropoff_missing', count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) FROM taxi_trips
UNION ALL SELECT 'distance_missing', count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance)) FROM taxi_trips
UNION ALL SELECT 'duration_negative', count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) FROM taxi_trips
UNION ALL SELECT 'label_negative', count(*) FILTER (WHERE fare_amount < 0) FROM taxi_trips
"""

SCALER_STATISTICS_SQL = """
WITH v AS (
  SELECT 'trip_distance' AS column_name, CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS x FROM taxi_trips
  UNION ALL
  SELECT 'trip_duration', (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 FROM taxi_trips
), s AS (
  SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS sd FROM v GROUP BY column_name
)
SELECT column_name AS "column", n, mean, sd, CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale FROM s
"""

CATEGORY_VOCABULARY_SQL = """
WITH f AS (
  SELECT DISTINCT 'pickup_hour' AS feature, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS value FROM taxi_trips
  UNION
  SELECT DISTINCT 'pickup_dow', CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) FROM taxi_trips
)
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY value ASC NULLS LAST) - 1 AS INTEGER) AS slot, value
FROM f
"""
