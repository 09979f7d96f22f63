import numpy as np
import pytest
from pyspark.sql import functions as F

from riskpanel.operators import models as M
from riskpanel.plans import calibration as C
from riskpanel.plans import modeling as Mo
from riskpanel.plans.assemble import present_pupils


def test_correction_is_the_best_non_decreasing_fit(spark):
    rng = np.random.default_rng(2)
    prob = np.round(rng.random(400), 2)
    label = (rng.random(400) < prob ** 2).astype(float)
    df = spark.createDataFrame(list(zip(prob.tolist(), label.tolist())), "prob double, label double")
    got = {r.prob: r.fixed for r in C.apply_correction(C.fit_correction(df), df, "prob", "fixed").collect()}
    levels = sorted(got)
    # the fit at a point is the largest, over starts before it, of the smallest mean over ends after it
    best = [max(min(label[(prob >= a) & (prob <= b)].mean() for b in levels if b >= p) for a in levels if a <= p) for p in levels]
    assert [got[p] for p in levels] == pytest.approx(best)
    assert np.mean([got[p] for p in prob]) == pytest.approx(label.mean())


def test_calibrated_scores_of_a_trained_model(spark, sf0001, tmp_path):
    trained, out = str(tmp_path / "trained"), str(tmp_path / "calibrated")
    # a made-up training output: the chosen model and predictions of both years
    spark.createDataFrame([("boosted_trees", 0.7), ("majority_baseline", 0.9)], "model string, auc_mean double") \
        .write.parquet(f"{trained}/cv_auc")
    guess = (F.pmod(F.xxhash64("id_aluno"), F.lit(100)) / 100).alias("prob_alfabetizado")
    pupils = present_pupils(spark, sf0001).where("alfabetizado is not null and ano in (2023, 2024)")
    pupils.select(*Mo.PRED_KEYS, guess).write.partitionBy("ano").parquet(f"{trained}/predictions")
    candidates = {"boosted_trees": lambda n: M.boosted_trees(rounds=3)}
    result = C.calibrate_risk_scores(spark, sf0001, out, trained, candidates)
    rows = sorted(result.collect(), key=lambda r: r.prob_alfabetizado)
    assert len(rows) == pupils.where("ano = 2024").count()
    fixed = [r.prob_calibrada for r in rows]
    assert fixed == sorted(fixed) and 0 <= fixed[0] and fixed[-1] <= 1
    brier = spark.read.json(f"{out}/brier").first()
    truth = np.array([float(r.alfabetizado) for r in rows])
    assert brier.brier_after == pytest.approx(np.mean((np.array(fixed) - truth) ** 2))
