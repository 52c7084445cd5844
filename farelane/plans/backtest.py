"""Backtests: each month predicted by a model that knows only what had arrived before it began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.metrics import regression_metric_columns
from farelane.operators.fare_model import DEFAULT_TREES
from farelane.plans.scoring import score_rows
from farelane.plans.training import fit_model, labeled
from farelane.plans.trip_reports import trips
from farelane.sources.tables import LABEL, PICKUP

RESULT = "month date, train_rows bigint, test_rows bigint, rmse double, mae double, mean_error double, baseline_rmse double"


def known_before(rows: DataFrame, month) -> DataFrame:
    """Trips that were picked up and had arrived before the month's first instant."""
    start = F.lit(month).cast("date").cast("timestamp_ntz")
    return rows.where((F.col(PICKUP) < start) & (F.col("ingest_ts") < start))


def backtest_by_month(spark: SparkSession, base: str, trees: int = DEFAULT_TREES, **settings) -> DataFrame:
    """Errors of the fare model by month, beside those of the mean fare known before.

    Features and trees are fitted anew for every month, so nothing that arrived later can
    reach them. Months without trips to learn from are left out.
    """
    rows = labeled(trips(spark, base)).where(F.col(PICKUP).isNotNull())
    month = F.trunc(F.col(PICKUP).cast("date"), "month")
    sizes = rows.groupBy(month.alias("month")).count().orderBy("month").collect()
    out = []
    for first, test_rows in sizes:
        train = known_before(rows, first)
        train_rows, mean = train.agg(F.count(F.lit(1)), F.avg(LABEL)).first()
        if not train_rows:
            continue
        model = fit_model(train, trees=trees, regularised=True, **settings)
        scored = score_rows(model, rows.where(month == F.lit(first)), keep=[LABEL])
        baseline = F.sqrt(F.avg((F.col(LABEL) - mean) ** 2)).alias("baseline")
        bias = F.avg(F.col("prediction") - F.col(LABEL)).alias("bias")
        found = scored.agg(*regression_metric_columns(LABEL, "prediction"), bias, baseline).first()
        out.append((first, train_rows, test_rows, found["rmse"], found["mae"], found["bias"], found["baseline"]))
    return spark.createDataFrame(out, RESULT)
