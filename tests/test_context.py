import numpy as np
import pandas as pd
import pytest

from riskpanel.operators.context import against_context
from riskpanel.plans import explore as E
from tests.frames import assert_same


def pupils(seed=5, n=600):
    rng = np.random.default_rng(seed)
    state = rng.choice(["A", "B", "C"], n, p=[0.6, 0.3, 0.1])
    x = rng.integers(0, 5, n).astype(float)
    x[rng.random(n) < 0.2] = np.nan
    kind = rng.choice(["m", "e", None], n)
    label = rng.random(n) < 0.2 + 0.1 * np.nan_to_num(x, nan=2.0) + 0.2 * (state == "A")
    return pd.DataFrame({"state": state, "x": x, "kind": kind, "label": label, "w": rng.random(n) + 0.5})


def compared(spark, pdf):
    rows = pdf.astype(object).where(pdf.notna(), None).values.tolist()
    df = spark.createDataFrame(rows, "state string, x double, kind string, label boolean, w double")
    return {r.state: r for r in against_context(df, ["x"], "kind", "state", "label", "w", penalty=1e-9).collect()}


def test_expectation_equals_a_model_fitted_on_the_other_groups_rows(spark):
    pdf = pupils()
    got = compared(spark, pdf)
    x = np.column_stack([np.ones(len(pdf)), pdf.x.fillna(0), pdf.x.isna(), pdf.kind == "m", pdf.kind == "e"]).astype(float)
    for state in "ABC":
        own = (pdf.state == state).to_numpy()
        model = np.linalg.lstsq(x[~own], pdf.label[~own].astype(float), rcond=None)[0]
        expected = np.average(np.clip(x[own] @ model, 0, 1), weights=pdf.w[own])
        assert got[state].expected == pytest.approx(expected, abs=1e-6)
        assert got[state].observed == pytest.approx(np.average(pdf.label[own], weights=pdf.w[own]))
        assert got[state].n == own.sum()


def test_own_labels_do_not_move_the_own_expectation(spark):
    pdf = pupils()
    before = compared(spark, pdf)
    pdf.loc[pdf.state == "B", "label"] = True
    after = compared(spark, pdf)
    assert after["B"].expected == before["B"].expected and after["B"].observed == 1
    assert after["A"].expected != before["A"].expected


def test_group_without_weight_or_without_others(spark):
    pdf = pupils()
    pdf.loc[pdf.state == "C", "w"] = 0.0
    got = compared(spark, pdf)
    assert got["C"].expected is None and got["C"].observed is None
    assert compared(spark, pdf[pdf.state == "A"])["A"].expected is None
    assert compared(spark, pdf[pdf.state == "none"]) == {}


def test_states_against_context(spark, sf001, duck_sf001):
    result = E.state_performance_vs_context(spark, sf001)
    rows = result.collect()
    assert rows and all(0 <= r.taxa_esperada <= 1 for r in rows)
    gaps = [r.diferenca_pontos for r in rows]
    assert gaps == sorted(gaps, reverse=True)
    assert_same(result.selectExpr("sigla_uf", "n", "taxa_observada as rate"), duck_sf001,
                f"select * from ({E.WEIGHTED_RATE_BY_STATE_SQL}) where ano = 2024", ["sigla_uf"])
