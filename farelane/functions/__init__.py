"""Column expressions: trip time features and error metrics."""

from farelane.functions.metrics import regression_metric_columns, regression_metrics
from farelane.functions.time import duration_minutes, hour, nan_to_null, present, wall_clock, weekday

__all__ = [
    "duration_minutes",
    "hour",
    "nan_to_null",
    "present",
    "regression_metric_columns",
    "regression_metrics",
    "wall_clock",
    "weekday",
]
