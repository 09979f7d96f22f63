"""Calibration job: probabilities corrected so that they can be read as risks."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators import models as M
from riskpanel.operators.evaluate import write_report
from riskpanel.operators.panel import read_by_year
from riskpanel.plans import modeling
from riskpanel.session import run_folder


def fit_correction(held_out: DataFrame, label: str = "label", prob: str = "prob", weight: str | None = None) -> IsotonicRegressionModel:
    """The non-decreasing function of the probability closest to the labels in squared error.

    Equal probabilities are counted together first, so the fit sees one row for each. ``weight``
    says how many rows a row stands for.
    """
    n = F.col(weight) if weight else F.lit(1.0)
    pooled = held_out.groupBy(F.col(prob).alias("prob")).agg(
        (F.sum(F.col(label) * n) / F.sum(n)).alias("share"), F.sum(n).alias("rows"))
    return IsotonicRegression(featuresCol="prob", labelCol="share", weightCol="rows").fit(pooled)


def apply_correction(model: IsotonicRegressionModel, scored: DataFrame, prob: str = "prob_alfabetizado",
                     name: str = "prob_calibrada") -> DataFrame:
    corrected = model.copy({model.featuresCol: prob, model.predictionCol: "_corrected"}).transform(scored)
    return corrected.withColumn(name, F.least(F.greatest("_corrected", F.lit(0.0)), F.lit(1.0))).drop("_corrected")


def calibrate_risk_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          trained_dir: str | None = None, candidates: dict | None = None) -> DataFrame:
    """Learn a correction on held-out 2023 probabilities and apply it to the 2024 predictions.

    The held-out probabilities come from the kind of model that the training job chose, fitted
    without the pupil's municipality. Writes the correction and the 2024 Brier score before and
    after it. ``trained_dir`` is the output folder of a training job; without one, it runs first.
    """
    out = out_dir or run_folder(spark, "calibration")
    trained = trained_dir or modeling.trained_folder(spark, data_dir)
    chosen = modeling.chosen_model(spark, trained)
    rows = M.labelled(modeling.materialized_panel(spark, data_dir), modeling.TRAIN_YEAR)
    make = (candidates or modeling.candidate_models())[chosen]
    held_out = M.held_out_scores(rows, M.group_kfold(rows), {chosen: make}, modeling.SPEC,
                                 scale_for=["logistic_regression"], parallelism=3)
    fit_correction(held_out, weight="weight").write().overwrite().save(f"{out}/correction")
    written = read_by_year(spark, f"{trained}/predictions").where(F.col("ano") == modeling.TEST_YEAR)
    corrected = apply_correction(IsotonicRegressionModel.load(f"{out}/correction"), written)
    truth = F.col("alfabetizado").cast("double")
    write_report(corrected.agg(F.avg((F.col("prob_alfabetizado") - truth) ** 2).alias("brier_before"),
                               F.avg((F.col("prob_calibrada") - truth) ** 2).alias("brier_after")), f"{out}/brier")
    return corrected.select("id_aluno", "id_municipio", "alfabetizado", "prob_alfabetizado", "prob_calibrada")
