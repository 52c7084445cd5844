"""Regression error metrics as one distributed aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metric_columns(label: str | Column, prediction: str | Column) -> list[Column]:
    """Aggregates for rows, mse, rmse, mae and r2 of ``prediction`` against ``label``.

    r2 is ``1 - mse / var_pop(label)``; a constant label gives null rather
    than a division error.
    """
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    e = p - y
    mse = F.avg(e * e)
    var = F.var_pop(y)
    return [
        F.count(F.lit(1)).alias("rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(var > 0, F.lit(1.0) - mse / var).alias("r2"),
    ]


def regression_metrics(df: DataFrame, label: str = "fare_amount", prediction: str = "prediction") -> DataFrame:
    """One row: rows, mse, rmse, mae, r2."""
    return df.agg(*regression_metric_columns(label, prediction))
