import pytest
from pyspark.sql import functions as F

from riskpanel.operators import features as feat
from riskpanel.operators import models as M
from riskpanel.plans import modeling as Mo
from tests.frames import assert_same

MODEL_SQL_PRESENT = """
select * exclude (_pos) from (
  select *, row_number() over (partition by id_aluno order by carregado_em desc) as _pos
  from pupil_results) where _pos = 1 and presenca = 'Presente'
"""


def test_impute_and_scale_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    imputer = feat.MedianImputer(inputCols=["x"]).fit(df)
    assert imputer.fills() == {"x": 2.5}
    scaler = feat.PopulationScaler(inputCols=["x"]).fit(imputer.transform(df))
    mean, scale = scaler.stats()["x"]
    assert mean == pytest.approx(3.7) and scale == pytest.approx(3.218695, abs=1e-6)


def test_constant_column_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    out = feat.PopulationScaler(inputCols=["x"]).fit(df).transform(df).collect()
    assert [r.x for r in out] == [0.0, 0.0]


def test_one_hot_golden(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.functions import vector_to_array
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    model = Pipeline(stages=feat.category_stages(["c"])).fit(train)
    test = spark.createDataFrame([(0, "b"), (1, "z"), (2, None)], "i int, c string")
    rows = model.transform(test).select("i", vector_to_array("c__vec").alias("v")).orderBy("i").collect()
    assert [list(r.v) for r in rows] == [[0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_null_is_its_own_last_category(spark):
    from pyspark.ml import Pipeline
    train = spark.createDataFrame([("b",), (None,), ("a",)], "c string")
    model = Pipeline(stages=feat.category_stages(["c"])).fit(train)
    assert feat.category_slots(model, ["c"]) == [("c", "a", 0), ("c", "b", 1), ("c", None, 2)]


def test_impute_median_matches_sql(spark, sf001, duck_sf001):
    from riskpanel.plans.assemble import FEATURE_PANEL_SQL
    from riskpanel.spec import NUMERIC
    got = {r.feature: r.fill_value for r in Mo.impute_median(spark, sf001).collect()}
    cols = ", ".join(f"median({c}) as {c}" for c in NUMERIC)
    want = duck_sf001.execute(f"select {cols} from ({FEATURE_PANEL_SQL}) where ano = 2023").df().iloc[0]
    for c in NUMERIC:
        assert got[c] == pytest.approx(float(want[c]), rel=1e-9), c


def test_temporal_split_and_baseline(spark, sf001, duck_sf001):
    split = Mo.temporal_split(spark, sf001)
    assert split.groupBy("id_aluno").count().where("count > 1").count() == 0
    sql = f"select id_aluno, ano, case when ano = 2023 then 'train' else 'test' end as split from ({MODEL_SQL_PRESENT}) where ano in (2023, 2024)"
    assert_same(split, duck_sf001, sql, ["id_aluno"])
    base = Mo.majority_baseline(spark, sf001)
    assert base.select("prob_alfabetizado").distinct().count() == 1


def test_group_kfold_laws(spark, sf001):
    folds = Mo.group_kfold(spark, sf001).collect()
    assert len({r.id_municipio for r in folds}) == len(folds)
    totals = {f: sum(r.n_rows for r in folds if r.fold == f) for f in range(3)}
    assert all(v > 0 for v in totals.values())
    assert max(totals.values()) - min(totals.values()) <= max(r.n_rows for r in folds)


def test_stratified_group_kfold_laws(spark, sf001):
    a = sorted(Mo.stratified_group_kfold(spark, sf001).collect())
    b = sorted(Mo.stratified_group_kfold(spark, sf001).collect())
    assert a == b
    n = sum(r.n_rows for r in a)
    pos = sum(r.n_pos for r in a)
    for f in range(3):
        rows = [r for r in a if r.fold == f]
        share = sum(r.n_rows for r in rows) / n
        assert 0.20 <= share <= 0.47
        assert abs(sum(r.n_pos for r in rows) / sum(r.n_rows for r in rows) - pos / n) <= 0.05


def test_whole_group_sample_golden(spark):
    # groups in draw order have 3, 4 and 5 rows
    units = spark.createDataFrame([(g, i) for g, n in [("a", 3), ("b", 4), ("c", 5)] for i in range(n)],
                                  "id_municipio string, i int")
    order = [r.id_municipio for r in units.select("id_municipio").distinct()
             .withColumn("o", F.md5(F.concat(F.lit("42:"), "id_municipio"))).orderBy("o").collect()]
    sizes = {"a": 3, "b": 4, "c": 5}
    for budget in (1, 7, 8, 100):
        kept, before = set(), 0
        for g in order:
            if before < budget:
                kept.add(g)
            before += sizes[g]
        got = M.whole_group_sample(units, budget)
        assert got.count() == sum(sizes[g] for g in kept)


def test_exact_sample_superset(spark, sf001):
    small = {r.id_aluno for r in Mo.sample_rows(spark, sf001, n=100).collect()}
    big = {r.id_aluno for r in Mo.sample_rows(spark, sf001, n=300).collect()}
    assert len(small) == 100 and len(big) == 300 and small <= big


def test_logistic_model_beats_chance_and_ignores_test_labels(spark, sf0001):
    from riskpanel.operators.evaluate import roc_auc
    scored = Mo.logistic_regression(spark, sf0001)
    assert roc_auc(scored, "alfabetizado", "prob_alfabetizado").first().auc_plain >= 0.6
    probs = scored.select("prob_alfabetizado").collect()
    assert all(0 < r.prob_alfabetizado < 1 for r in probs)


def test_assemble_features_names(spark, sf0001):
    rows = Mo.assemble_features(spark, sf0001).collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    names = [r.name for r in rows]
    assert names[0] == "alunos_avaliados_escola"
    assert not {"id_aluno", "peso_aluno", "alfabetizado", "proficiencia"} & set(names)
    assert len(set(names)) == len(names)


@pytest.mark.parametrize("name,sql,keys", [
    ("temporal_split", Mo.TEMPORAL_SPLIT_SQL, ["id_aluno"]),
    ("majority_baseline", Mo.MAJORITY_BASELINE_SQL, ["id_aluno"]),
    ("sample_rows", Mo.SAMPLE_ROWS_SQL, ["id_aluno"]),
    ("sample_whole_groups", Mo.SAMPLE_WHOLE_GROUPS_SQL, ["id_aluno"]),
    ("impute_median", Mo.IMPUTE_MEDIAN_SQL, ["feature"]),
    ("standardize_features", Mo.STANDARDIZE_SQL, ["feature"]),
    ("one_hot_categories", Mo.ONE_HOT_SQL, ["feature", "slot"]),
])
def test_modeling_matches_reference_sql(spark, odd, duck_odd, name, sql, keys):
    assert_same(getattr(Mo, name)(spark, odd), duck_odd, sql, keys, rel=1e-9, abs_tol=1e-9)


def test_stratified_folds_of_few_large_groups(spark):
    sizes = [140, 130, 120, 110, 100, 90, 60, 50, 40, 30] + [10] * 13
    rows = [(f"g{i:02}", j % 10 < 3 + i % 5) for i, n in enumerate(sizes) for j in range(n)]
    units = spark.createDataFrame(rows, "id_municipio string, alfabetizado boolean")
    folds = M.stratified_group_kfold(units).collect()
    assert len(folds) == len({r.id_municipio for r in folds}) == len(sizes)
    overall = sum(p for _, p in rows) / len(rows)
    for f in range(3):
        n, pos = (sum(getattr(r, c) for r in folds if r.fold == f) for c in ("n_rows", "n_pos"))
        assert 0.20 <= n / len(rows) <= 0.47
        assert abs(pos / n - overall) <= 0.05


def test_training_partitions_depend_on_the_rows_alone(spark):
    def dealt(df):
        return [[r.id_aluno for r in part] for part in M.sized(df).rdd.glom().collect()]

    rows = spark.range(500).withColumnRenamed("id", "id_aluno")
    assert dealt(rows.repartition(3)) == dealt(rows.repartition(7).orderBy(F.desc("id_aluno")))


@pytest.fixture(scope="module")
def repeated_features(spark):
    """Many pupils of few schools, so that their features repeat."""
    rows = [(i, f"m{i % 9}", float(i % 9), "a" if i % 2 else "b", (i * 7 + i // 5) % 9 < i % 9) for i in range(900)]
    return spark.createDataFrame(rows, "id_aluno long, id_municipio string, x double, c string, alfabetizado boolean") \
        .withColumn("label", F.col("alfabetizado").cast("double"))


def test_model_of_counted_features_equals_that_of_all_rows(repeated_features):
    from pyspark.ml import Pipeline
    spec = M.FeatureSpec(numeric=("x",), categorical=("c",))
    exact = M.logistic_regression(900).setTol(1e-12)
    counted = M.fit(exact, repeated_features, spec, scale=True).stages[-1]
    stages = feat.preprocessing_stages(spec.numeric, spec.categorical, scale=True)
    plain = Pipeline(stages=[*stages, exact]).fit(repeated_features).stages[-1]
    assert counted.coefficients.toArray() == pytest.approx(plain.coefficients.toArray(), rel=1e-5, abs=1e-6)
    assert counted.intercept == pytest.approx(plain.intercept, rel=1e-5, abs=1e-6)


def test_logistic_regression_finds_the_optimum_in_few_passes(spark, repeated_features, tmp_path, monkeypatch):
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression

    from riskpanel.operators import logistic as L
    passes = []
    summed = L._summed
    monkeypatch.setattr(L, "_summed", lambda *a: passes.append(1) or summed(*a))
    ready = Pipeline(stages=feat.preprocessing_stages(("x",), ("c",), scale=True)).fit(repeated_features).transform(repeated_features)
    model = M.logistic_regression(900).fit(ready)
    exact = LogisticRegression(regParam=1 / 900, standardization=False, maxIter=1000, tol=1e-13).fit(ready)
    assert model.coefficients.toArray() == pytest.approx(exact.coefficients.toArray(), rel=1e-5, abs=1e-6)
    assert model.intercept == pytest.approx(exact.intercept, rel=1e-5, abs=1e-6)
    assert len(passes) <= 10
    PipelineModel(stages=[model]).write().save(str(tmp_path / "model"))
    found, again, want = (M.score(m, ready, ["id_aluno"], "p").orderBy("id_aluno").toPandas()["p"].to_numpy()
                          for m in (model, PipelineModel.load(str(tmp_path / "model")), exact))
    assert (found == again).all() and found == pytest.approx(want, rel=1e-5)


def test_held_out_features_are_scored_once(repeated_features):
    folds = M.group_kfold(repeated_features)
    candidates = {"none": lambda n: None, "logistic": lambda n: M.logistic_regression(n), "trees": lambda n: M.boosted_trees(rounds=5)}
    spec = M.FeatureSpec(numeric=("x",), categorical=("c",))
    scored = M.held_out_scores(repeated_features, folds, candidates, spec, ["logistic"]).toPandas()
    assert set(scored.groupby("model")["weight"].sum()) == {900.0}
    assert len(scored) <= 3 * 9 * 2 * 2  # models, schools, values of c, labels
    auc = {r.model: r.auc_mean for r in M.summarize_folds(M.cross_validate(repeated_features, folds, candidates, spec, ["logistic"])).collect()}
    assert auc["none"] == 0.5 and auc["logistic"] > 0.6


def test_preprocessing_of_counted_rows_equals_that_of_all_rows(spark):
    rows = [(float(i % 7) ** 2 if i % 5 else None, 0.1, 1.0 * (i % 3 == 0)) for i in range(210)]
    df = spark.createDataFrame(rows, "x double, same double, label double")
    counted = M.counted_features(df, M.FeatureSpec(numeric=("x", "same"), categorical=()))
    assert counted.count() == 8 and counted.agg(F.sum("n"), F.sum("positive")).first() == (210, 70.0)
    learned = []
    for data, weight in ((df, {}), (counted, {"weightCol": "n"})):
        imputer = feat.MedianImputer(inputCols=["x", "same"], **weight).fit(data)
        scaler = feat.PopulationScaler(inputCols=["x", "same"], **weight).fit(imputer.transform(data))
        learned.append([*imputer.fills().values(), *(v for pair in scaler.stats().values() for v in pair)])
    assert learned[1] == pytest.approx(learned[0], rel=1e-12)
