"""Fitted feature encoders as ``pyspark.ml`` stages.

MLlib's own ``OneHotEncoder`` treats values as positions and drops the last
slot, and its ``StandardScaler`` divides by the sample deviation without
centring. These stages give the semantics the fare model needs:

* :class:`OneHotCategories` learns the sorted distinct values of a column
  (plus a slot for null when one is seen), keeps every slot and fails on a
  value it never saw;
* :class:`StandardScale` centres by the mean and divides by the population
  deviation of present values, with a scale of 1 for a constant column;
* :class:`ConcatFeatures` concatenates the blocks into one ``array<double>``;
* :class:`ArrayToVector` turns that array into the ``VectorUDT`` the tree
  learner reads, with missing elements as a fixed low sentinel.

Fitting an encoder takes one aggregate, and :class:`FitTogether` fits several
with the same one; only category lists and moments reach the Spark driver. State lives in JSON-valued params, so every stage is saved
and reloaded with its pipeline.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import islice

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.time import nan_to_null, present

MISSING_SENTINEL = -1.0e30


class Encoder(Estimator):
    """An estimator that learns from aggregates over all rows."""

    def aggregates(self) -> list[Column]:
        raise NotImplementedError

    def learned(self, *values) -> Model:
        """The model for the values of ``aggregates``."""
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> Model:
        return self.learned(*dataset.agg(*self.aggregates()).first())


class FitTogether(Estimator):
    """Fit ``encoders``, none of which reads another's output, in one pass over the rows."""

    def __init__(self, encoders: Sequence[Encoder]):
        super().__init__()
        self.encoders = list(encoders)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        wanted = [e.aggregates() for e in self.encoders]
        values = iter(dataset.agg(*(a for part in wanted for a in part)).first())
        return PipelineModel([e.learned(*islice(values, len(part))) for e, part in zip(self.encoders, wanted)])


class OneHotCategories(Encoder, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the categories of ``inputCol``: distinct non-null values ascending, then null if seen.

    For columns with few different values: each one becomes a slot of every row's features.
    """

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def aggregates(self) -> list[Column]:
        c = F.col(self.getInputCol())
        return [F.collect_set(c), F.count_if(c.isNull())]

    def learned(self, values: list, nulls: int) -> "OneHotCategoriesModel":
        model = OneHotCategoriesModel(
            inputCol=self.getInputCol(),
            outputCol=self.getOutputCol(),
            categories=json.dumps(sorted(values)),
            nullSlot=nulls > 0,
        )
        return self._copyValues(model)


class OneHotCategoriesModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    categories = Param(Params._dummy(), "categories", "JSON list of the learned values", TypeConverters.toString)
    nullSlot = Param(Params._dummy(), "nullSlot", "whether null has a slot of its own", TypeConverters.toBoolean)

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str | None = None,
        outputCol: str | None = None,
        categories: str = "[]",
        nullSlot: bool = False,
    ):
        super().__init__()
        self._setDefault(categories="[]", nullSlot=False)
        self._set(**self._input_kwargs)

    def values(self) -> list:
        return json.loads(self.getOrDefault(self.categories))

    def slots(self) -> list:
        """Slot order: learned values, then ``None`` for the null slot."""
        return self.values() + ([None] if self.getOrDefault(self.nullSlot) else [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col = self.getInputCol()
        c = F.col(col)
        values = self.values()
        has_null = self.getOrDefault(self.nullSlot)
        slots = [F.when(c == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in values]
        if has_null:
            slots.append(F.when(c.isNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
        known = c.isin(values) if values else F.lit(False)
        if has_null:
            known = known | c.isNull()
        unseen = F.raise_error(
            F.concat(F.lit(f"{col}: category not seen at fit: "), F.coalesce(c.cast("string"), F.lit("null")))
        )
        encoded = F.when(known, F.array(*slots) if slots else F.array().cast("array<double>")).otherwise(unseen)
        return dataset.withColumn(self.getOutputCol(), encoded.cast("array<double>"))


class StandardScale(Encoder, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learn mean and population deviation of each input over values that are neither null nor NaN."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def aggregates(self) -> list[Column]:
        counts = [F.count_if(present(c)) for c in self.getInputCols()]
        moments = [f(nan_to_null(c)) for f in (F.avg, F.stddev_pop) for c in self.getInputCols()]
        return counts + moments

    def learned(self, *values) -> "StandardScaleModel":
        cols = self.getInputCols()
        counts, means, deviations = (json.dumps(values[i : i + len(cols)]) for i in range(0, 3 * len(cols), len(cols)))
        model = StandardScaleModel(
            inputCols=cols,
            outputCols=self.getOutputCols(),
            counts=counts,
            means=means,
            deviations=deviations,
        )
        return self._copyValues(model)


class StandardScaleModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    counts = Param(Params._dummy(), "counts", "JSON list of present-value counts", TypeConverters.toString)
    means = Param(Params._dummy(), "means", "JSON list of means", TypeConverters.toString)
    deviations = Param(Params._dummy(), "deviations", "JSON list of population deviations", TypeConverters.toString)

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: list[str] | None = None,
        outputCols: list[str] | None = None,
        counts: str = "[]",
        means: str = "[]",
        deviations: str = "[]",
    ):
        super().__init__()
        self._setDefault(counts="[]", means="[]", deviations="[]")
        self._set(**self._input_kwargs)

    def statistics(self) -> list[dict]:
        """Per input: column, n, mean, sd and the scale used (sd, or 1 when sd is 0)."""
        out = []
        for c, n, m, s in zip(
            self.getInputCols(),
            json.loads(self.getOrDefault(self.counts)),
            json.loads(self.getOrDefault(self.means)),
            json.loads(self.getOrDefault(self.deviations)),
        ):
            scale = None if s is None else (s if s != 0 else 1.0)
            out.append({"column": c, "n": n, "mean": m, "sd": s, "scale": scale})
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        new = {}
        for stat, out in zip(self.statistics(), self.getOutputCols()):
            x = nan_to_null(stat["column"])
            if stat["mean"] is None:
                new[out] = F.lit(None).cast("double")
            else:
                new[out] = ((x - F.lit(stat["mean"])) / F.lit(stat["scale"])).cast("double")
        return dataset.withColumns(new)


class ConcatFeatures(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Concatenate array and scalar columns, in ``inputCols`` order, into one ``array<double>``."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        types = {f.name: f.dataType.typeName() for f in dataset.schema.fields}
        parts = []
        for c in self.getInputCols():
            if types[c] == "array":
                parts.append(F.col(c).cast("array<double>"))
            else:
                parts.append(F.array(F.col(c).cast("double")))
        return dataset.withColumn(self.getOutputCol(), F.concat(*parts))


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Dense vector of an ``array<double>``; null elements become ``MISSING_SENTINEL``.

    The sentinel sorts below every real value, so a tree can route missing
    values by splitting just above it.
    """

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        filled = F.transform(F.col(self.getInputCol()), lambda e: F.coalesce(e, F.lit(MISSING_SENTINEL)))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(filled))
