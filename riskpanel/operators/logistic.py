"""L2 logistic regression on counted feature vectors, solved by Newton's method.

Each step is one Spark job: tasks sum the loss, its gradient and its curvature over their
vectors, and only these sums, whose size depends on the number of features alone, reach the
driver. About ten steps lead to the optimum, however many rows there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.operators.boosting import counted_vectors
from riskpanel.session import ensure_checkpoint_dir, ship_package

MAX_STEPS = 100


def loss_sums(x: np.ndarray, n: np.ndarray, positive: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Loss of the weights ``w`` (intercept last), then its gradient, then its curvature, as one array."""
    x = np.column_stack([x, np.ones(len(x))])
    z = x @ w
    p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    loss = np.logaddexp(0, z) @ n - positive @ z
    return np.concatenate([[loss], (n * p - positive) @ x, ((x * (n * p * (1 - p))[:, None]).T @ x).ravel()])


class CountedLogistic(Estimator):
    """Minimises mean log-loss + ``penalty`` / 2 * squared coefficients; the intercept is free."""

    def __init__(self, penalty: float, features: str = "features", label: str = "label", tol: float = 1e-9):
        super().__init__()
        self.penalty, self.features, self.label, self.tol = penalty, features, label, tol

    def setTol(self, tol: float) -> "CountedLogistic":
        """Stop when a step is expected to lower the loss by no more than this share."""
        self.tol = tol
        return self

    def _fit(self, dataset: DataFrame) -> "LogisticModel":
        ensure_checkpoint_dir(dataset.sparkSession)
        return self.fit_counted(counted_vectors(dataset, self.features, self.label).checkpoint())

    def fit_counted(self, counted: DataFrame) -> "LogisticModel":
        """Fit to the result of ``counted_vectors``, which is read once for each step."""
        ship_package(counted.sparkSession)
        width, n, positive = counted.agg(F.max(F.size("vector")), F.sum("n"), F.sum("positive")).first()
        if not n:
            raise ValueError("there are no rows to fit a logistic regression to")
        if positive in (0, n):
            return LogisticModel([0.0] * width, float("inf") if positive else float("-inf"), self.features)
        ridge = np.append(np.full(width, self.penalty * n), 0.0)
        w = np.append(np.zeros(width), np.log(positive / (n - positive)))
        last, lowest = w, np.inf
        for _ in range(MAX_STEPS):
            sums = _summed(counted, w)
            loss = sums[0] + ridge @ w ** 2 / 2
            if loss > lowest * (1 + 1e-12):  # the step was too long
                w = (w + last) / 2
                continue
            last, lowest = w, loss
            slope = sums[1:width + 2] + ridge * w
            step = np.linalg.solve(sums[width + 2:].reshape(width + 1, -1) + np.diag(ridge), slope)
            w = w - step
            if step @ slope / 2 <= self.tol * loss:
                break
        return LogisticModel(w[:-1].tolist(), float(w[-1]), self.features)


def _summed(counted: DataFrame, w: np.ndarray) -> np.ndarray:
    def run(batches):
        total = np.zeros(1 + len(w) + len(w) ** 2)
        for batch in batches:
            if batch.num_rows:
                vectors, n, positive = batch.columns
                x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                total += loss_sums(x, *(c.to_numpy(zero_copy_only=False).astype(float) for c in (n, positive)), w)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    parts = counted.select("vector", "n", "positive").mapInArrow(run, "sums binary").collect()
    return np.sum([np.frombuffer(bytes(r["sums"])) for r in parts], axis=0)


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, computed by Spark's own functions."""

    weights = Param(Params._dummy(), "weights", "one coefficient per feature", typeConverter=TypeConverters.toListFloat)
    bias = Param(Params._dummy(), "bias", "the intercept", typeConverter=TypeConverters.toFloat)
    features = Param(Params._dummy(), "features", "column of feature vectors", typeConverter=TypeConverters.toString)

    def __init__(self, weights: list[float] | None = None, bias: float = 0.0, features: str = "features"):
        super().__init__()
        self._set(weights=weights or [], bias=bias, features=features)

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault("weights"))

    @property
    def intercept(self) -> float:
        return self.getOrDefault("bias")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.lit(self.getOrDefault("weights")).cast("array<double>")
        products = F.zip_with(vector_to_array(self.getOrDefault("features")), weights, lambda x, w: x * w)
        log_odds = F.aggregate(products, F.lit(self.intercept), lambda total, x: total + x)
        return dataset.withColumn("_positive", 1 / (1 + F.exp(-log_odds))).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("_positive"), F.col("_positive")))).drop("_positive")
