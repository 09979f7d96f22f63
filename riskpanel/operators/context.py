"""How groups do against what their context predicts, each judged by a model of the others.

Rows that share all features are counted together first; what remains is bounded by the number
of different contexts (schools and networks), not of units. Every group then adds up its own
sums of squares and products. The sums of all groups less those of one are what a model without
that group needs, so leaving each group out costs no further pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import ensure_checkpoint_dir, ship_package


def design(rows: pd.DataFrame, numeric: Sequence[str], category: str, levels: Sequence[str | None]) -> np.ndarray:
    """Intercept, each number (0 if missing), a mark for each missing number, and one column per category.

    With the mark, the model itself learns what stands in for a missing number.
    """
    x = rows[list(numeric)].to_numpy(dtype=float)
    missing = np.isnan(x)
    own = rows[category].to_numpy(dtype=object)
    marks = [[pd.isna(v) if level is None else v == level for level in levels] for v in own]
    return np.hstack([np.ones((len(x), 1)), np.where(missing, 0.0, x), missing, np.array(marks, dtype=float).reshape(len(x), -1)])


def ridge(products: np.ndarray, with_label: np.ndarray, penalty: float) -> np.ndarray | None:
    """Coefficients of a linear model from its sums; None without rows.

    Columns are scaled by their own spread first, and those that never vary get no weight.
    """
    n = products[0, 0]
    if n <= 0:
        return None
    mean = products[0] / n
    covariance = products / n - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(covariance), 0.0))
    varies = spread > 1e-6 * (np.abs(mean) + 1e-6)
    varies[0] = False
    scale = spread[varies]
    coefficients = np.zeros(len(mean))
    if varies.any():
        inner = covariance[np.ix_(varies, varies)] / np.outer(scale, scale) + penalty * np.eye(len(scale))
        towards = (with_label / n - mean * with_label[0] / n)[varies] / scale
        coefficients[varies] = np.linalg.solve(inner, towards) / scale
    coefficients[0] = with_label[0] / n - coefficients @ mean
    return coefficients


def against_context(rows: DataFrame, numeric: Sequence[str], category: str, group: str, label: str, weight: str,
                    penalty: float = 0.05) -> DataFrame:
    """(group, n, observed, expected): weighted label means and what the other groups' model expects.

    The model is fitted on unweighted rows. A group whose weights sum to 0 has NULL means; a group
    without any others has no expectation. Rows need a label, a weight and a group.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    hit = F.col(label).cast("double")
    contexts = rows.groupBy(group, category, *numeric).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(hit).alias("_hits"), F.sum(weight).alias("_weight"),
        F.sum(F.col(weight) * hit).alias("_weighted_hits")).checkpoint()
    levels = [r[0] for r in contexts.select(category).distinct().orderBy(category).collect()]
    numeric = list(numeric)

    def sums(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([category, *numeric, "_n", "_hits"])
        x = design(pdf, numeric, category, levels)
        return pd.DataFrame({group: [pdf[group].iloc[0]], "products": [(x.T @ (x * pdf["_n"].to_numpy()[:, None])).ravel()],
                             "with_label": [x.T @ pdf["_hits"].to_numpy(dtype=float)]})

    kind = rows.schema[group].dataType.simpleString()
    parts = contexts.groupBy(group).applyInPandas(
        sums, f"{group} {kind}, products array<double>, with_label array<double>").orderBy(group).collect()
    products = {r[group]: np.array(r["products"]).reshape(len(r["with_label"]), -1) for r in parts}
    labels = {r[group]: np.array(r["with_label"]) for r in parts}
    models = {}
    for own in products:
        others = [g for g in products if g != own]
        models[own] = ridge(sum(products[g] for g in others), sum(labels[g] for g in others), penalty) if others else None

    def expect(pdf: pd.DataFrame) -> pd.DataFrame:
        own = pdf[group].iloc[0]
        w = pdf["_weight"].to_numpy(dtype=float)
        expected = None
        if models[own] is not None and w.sum() != 0:
            expected = float(np.clip(design(pdf, numeric, category, levels) @ models[own], 0.0, 1.0) @ w / w.sum())
        return pd.DataFrame({group: [own], "expected": pd.Series([expected], dtype="Float64")})

    expected = contexts.groupBy(group).applyInPandas(expect, f"{group} {kind}, expected double")
    observed = contexts.groupBy(group).agg(
        F.sum("_n").alias("n"), F.try_divide(F.sum("_weighted_hits"), F.sum("_weight")).alias("observed"))
    return observed.join(expected, group).select(group, "n", "observed", "expected")
