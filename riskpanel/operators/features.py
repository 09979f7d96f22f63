"""Feature preparation as ``pyspark.ml`` stages, fitted on training rows only.

* ``MedianImputer``: exact median per column (mean of the two middle values), learned
  from the training rows and applied to any split.
* ``PopulationScaler``: centre and divide by the population standard deviation (1 when
  it is 0, so a constant column becomes 0).
* ``category_stages``: one-hot encoding where categories are ordered by their stored
  text, a NULL seen in training is its own category placed last, and an unseen value
  encodes as all zeros.

All stages save and load with the pipeline (``DefaultParamsWritable``), so a reloaded
model transforms exactly as the fitted one. With a ``weightCol``, the learned values are those
of rows repeated as often as it says.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.operators.ordered import grouped_quantiles

# Stands for a NULL category; sorts after every ordinary text value.
NULL_CATEGORY = "\uffff"


class _HasStats(Params):
    values = Param(Params._dummy(), "values", "one learned value per input column",
                   typeConverter=TypeConverters.toListFloat)
    extra = Param(Params._dummy(), "extra", "a second learned value per input column",
                  typeConverter=TypeConverters.toListFloat)


def _weight(stage: HasWeightCol) -> str | None:
    return stage.getWeightCol() if stage.isSet(stage.weightCol) else None


def _long_values(df: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                                for c in columns])).alias("cv")
    return df.select(pairs, *keep).select("cv.column", "cv.value", *keep)


class MedianImputerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL (and NaN) by the learned median; a column with no training value is
    filled with 0, which no model can use (it is constant)."""

    @keyword_only
    def __init__(self, inputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fills(self) -> dict[str, float | None]:
        return {c: (None if math.isnan(v) else v) for c, v in zip(self.getInputCols(), self.getOrDefault("values"))}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = {}
        for c, v in self.fills().items():
            col = F.col(c).cast("double")
            col = F.when(~F.isnan(col), col)
            out[c] = F.coalesce(col, F.lit(0.0 if v is None else v))
        return dataset.withColumns(out)


class MedianImputer(Estimator, HasInputCols, HasWeightCol, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, weightCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        weight = _weight(self)
        values = _long_values(dataset, cols, *([weight] if weight else []))
        medians = grouped_quantiles(values, "column", "value", [0.5], weight=weight)
        values = [medians[c][0] if c in medians else math.nan for c in cols]
        return MedianImputerModel(inputCols=cols, values=values)


class PopulationScalerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / scale with the learned mean and population standard deviation."""

    @keyword_only
    def __init__(self, inputCols=None, values=None, extra=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def stats(self) -> dict[str, tuple[float, float]]:
        return dict(zip(self.getInputCols(), zip(self.getOrDefault("values"), self.getOrDefault("extra"))))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                                    for c, (m, s) in self.stats().items()})


class PopulationScaler(Estimator, HasInputCols, HasWeightCol, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, weightCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        if _weight(self):
            return self._fit_weighted(dataset, cols, F.col(_weight(self)))
        row = dataset.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                          *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(cols))]
        return PopulationScalerModel(inputCols=cols, values=means, extra=scales)

    def _fit_weighted(self, dataset: DataFrame, cols: Sequence[str], n) -> PopulationScalerModel:
        first = dataset.agg(F.struct(*[F.try_divide(F.sum(F.col(c) * n), F.sum(n)) for c in cols]),
                            F.struct(*[F.min(c) == F.max(c) for c in cols])).first()
        means = [float(m or 0.0) for m in first[0]]
        spread = dataset.agg(*[F.sqrt(F.try_divide(F.sum((F.col(c) - m) ** 2 * n), F.sum(n))) for c, m in zip(cols, means)]).first()
        scales = [1.0 if constant or not s else float(s) for constant, s in zip(first[1], spread)]
        return PopulationScalerModel(inputCols=cols, values=means, extra=scales)


class NullAsCategory(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Writes NULL categories as a sentinel that sorts after every other value."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: F.coalesce(F.col(c), F.lit(NULL_CATEGORY)) for c in self.getInputCols()})


def category_stages(categorical: Sequence[str]) -> list:
    """NULL sentinel, alphabetical indexing with an unseen bucket, and one-hot vectors
    whose dropped last slot is that unseen bucket."""
    idx = [f"{c}__idx" for c in categorical]
    vec = [f"{c}__vec" for c in categorical]
    return [NullAsCategory(inputCols=list(categorical)),
            StringIndexer(inputCols=list(categorical), outputCols=idx, stringOrderType="alphabetAsc",
                          handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True, handleInvalid="error")]


def preprocessing_stages(numeric: Sequence[str], categorical: Sequence[str], scale: bool,
                         output: str = "features", weight: str | None = None) -> list:
    """Imputation (and scaling) of the numeric block, one-hot of the categorical block,
    then one vector: numeric slots first, then the one-hot slots."""
    weighted = {"weightCol": weight} if weight else {}
    stages: list = [MedianImputer(inputCols=list(numeric), **weighted)]
    if scale:
        stages.append(PopulationScaler(inputCols=list(numeric), **weighted))
    stages += category_stages(categorical)
    stages.append(VectorAssembler(inputCols=list(numeric) + [f"{c}__vec" for c in categorical],
                                  outputCol=output, handleInvalid="keep"))
    return stages


def find_stage(model, kind):
    for stage in model.stages:
        if isinstance(stage, kind):
            return stage
    return None


def category_slots(pipeline_model, categorical: Sequence[str]) -> list[tuple[str, str, int]]:
    """(feature, category, slot) of every one-hot slot, from the fitted indexer."""
    from pyspark.ml.feature import StringIndexerModel
    indexer = find_stage(pipeline_model, StringIndexerModel)
    out = []
    for feature, labels in zip(categorical, indexer.labelsArray):
        for slot, label in enumerate(labels):
            out.append((feature, None if label == NULL_CATEGORY else label, slot))
    return out


def slot_names(pipeline_model, numeric: Sequence[str], categorical: Sequence[str]) -> list[tuple[str, str]]:
    """(name, source column) of every vector slot, in vector order."""
    names = [(c, c) for c in numeric]
    for feature, category, _ in category_slots(pipeline_model, categorical):
        shown = "NULL" if category is None else category
        names.append((f"{feature}={shown}", feature))
    return names
