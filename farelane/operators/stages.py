"""A frame-to-frame function as a pipeline stage, saved by its import path."""

from __future__ import annotations

import importlib
import logging
from collections.abc import Callable

from py4j.protocol import Py4JError
from pyspark import keyword_only
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, NumericType, StructField, StructType, TimestampNTZType, TimestampType


def import_path(fn: Callable) -> str:
    """``module:qualname`` of a module-level function; lambdas and local functions are refused."""
    module, qualname = getattr(fn, "__module__", None), getattr(fn, "__qualname__", "")
    if not module or "<" in qualname:
        raise ValueError(f"{fn!r} cannot be saved: only module-level functions can be reloaded by name")
    path = f"{module}:{qualname}"
    if resolve(path) is not fn:
        raise ValueError(f"{fn!r} cannot be saved: {path} does not resolve to it")
    return path


def resolve(path: str) -> Callable:
    module, _, qualname = path.partition(":")
    obj = importlib.import_module(module)
    for part in qualname.split("."):
        obj = getattr(obj, part)
    return obj


class FunctionStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Apply a stateless ``DataFrame -> DataFrame`` function; the output schema is the function's.

    The function is stored as an import path, checked when the stage is
    built and again when it is saved, so an unsavable stage fails at save
    time rather than when a reloaded model is applied.
    """

    function = Param(Params._dummy(), "function", "import path module:qualname", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, function: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, fn: Callable) -> "FunctionStage":
        return cls(function=import_path(fn))

    def save(self, path: str) -> None:
        resolve(self.getOrDefault(self.function))
        super().save(path)

    def write(self):
        resolve(self.getOrDefault(self.function))
        return super().write()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.transform(resolve(self.getOrDefault(self.function)))


def _general(kind: DataType) -> DataType:
    """The type that every convertible input type can be turned into."""
    return DoubleType() if isinstance(kind, NumericType) else TimestampNTZType() if isinstance(kind, TimestampType) else kind


def model_inputs(model: PipelineModel, rows: DataFrame) -> StructType:
    """The columns of ``rows`` that the model reads: those without which its stages cannot be planned.

    Nothing is computed. Stages must build on columns by name, as all stages here do.
    """
    model.transform(rows)

    def reads(column: str) -> bool:
        try:
            model.transform(rows.drop(column))
        except (PySparkException, Py4JError, KeyError, ValueError):
            return True
        return False

    log = logging.getLogger("DataFrameQueryContextLogger")
    log.disabled, before = True, log.disabled  # plans that fail are expected here
    try:
        return StructType([StructField(f.name, _general(f.dataType)) for f in rows.schema.fields if reads(f.name)])
    finally:
        log.disabled = before
