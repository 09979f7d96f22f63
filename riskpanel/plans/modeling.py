"""Modelling jobs: feature preparation, candidate models, validation and scoring.

The panel is written once per run to the shared work folder and read back, which cuts
the lineage before the fits, which read their input several times.
"""

from __future__ import annotations

import random

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.operators import features as feat
from riskpanel.operators import models as M
from riskpanel.operators.boosting import Boosting
from riskpanel.operators.pupils import present_pupils as _present
from riskpanel.operators.dimensions import previous_outcome
from riskpanel.operators.joins import left_enrich
from riskpanel.operators.panel import read_by_year, read_panel, write_panel
from riskpanel.plans.assemble import FEATURE_PANEL_SQL as FEATURE_PANEL_SQL_REF
from riskpanel.plans.assemble import feature_panel
from riskpanel.session import run_folder
from riskpanel.sources.tables import read_table
from riskpanel.spec import FeatureSpec

TRAIN_YEAR, TEST_YEAR = 2023, 2024
SPEC = FeatureSpec()
PRED_KEYS = ["id_aluno", "ano", "id_municipio", "id_escola", "peso_aluno", "alfabetizado"]
# Untuned boosted-tree settings and the random-search space over them.
BOOSTED_DEFAULTS = dict(rounds=400, learning_rate=0.08, max_depth=6, min_rows=20)
SEARCH_SPACE = {
    "rounds": [200, 400, 600, 800],
    "learning_rate": [0.03, 0.05, 0.08, 0.12],
    "max_depth": [5, 6, 7],
    "min_rows": [20, 50, 100, 200],
    "row_share": [0.7, 0.85, 1.0],
    "column_share": [0.7, 0.85, 1.0],
}
HISTORY_FEATURES = ["taxa_municipal_2023", "media_portugues_2023"]
# Fixed boosted-tree settings of the history ablation (31 leaves stands as depth 5).
HISTORY_BOOSTED = dict(rounds=400, learning_rate=0.05, max_depth=5, min_rows=20)


def materialized_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel, write it under the work folder, and read it back."""
    path = run_folder(spark, "panel")
    write_panel(feature_panel(spark, data_dir), path)
    return read_panel(spark, path)


def _present_years(spark, data_dir):
    return _present(read_table(spark, data_dir, "pupil_results"))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present pupils of the training and test years, labelled by split."""
    units = _present_years(spark, data_dir).where(F.col("ano").isin(TRAIN_YEAR, TEST_YEAR))
    return units.select("id_aluno", "ano", F.when(F.col("ano") == TRAIN_YEAR, "train").otherwise("test").alias("split"))


def _labelled_units(spark, data_dir, year):
    return _present_years(spark, data_dir).where((F.col("ano") == year) & F.col("alfabetizado").isNotNull())


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent 2023 label as a 0/1 probability for every labelled 2024 pupil."""
    majority = M.majority_class(_labelled_units(spark, data_dir, TRAIN_YEAR), "alfabetizado")
    test = _labelled_units(spark, data_dir, TEST_YEAR)
    return test.select("id_aluno", "alfabetizado", F.lit(1.0 if majority else 0.0).alias("prob_alfabetizado"))


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole municipalities dealt to 3 folds of similar row count."""
    return M.group_kfold(_labelled_units(spark, data_dir, TRAIN_YEAR))


def stratified_group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded whole-municipality folds balancing size and literate share."""
    return M.stratified_group_kfold(_labelled_units(spark, data_dir, TRAIN_YEAR))


def sample_whole_groups(spark: SparkSession, data_dir: str, budget: int = 400_000) -> DataFrame:
    """Whole municipalities in seeded order until the row budget is reached."""
    units = _labelled_units(spark, data_dir, TRAIN_YEAR)
    return M.whole_group_sample(units, budget).select("id_aluno", "id_municipio", "alfabetizado")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 30_000) -> DataFrame:
    """Exactly n labelled 2024 pupils in seeded MD5 order."""
    return M.exact_sample(_labelled_units(spark, data_dir, TEST_YEAR), n).select("id_aluno", "id_municipio")


def _train_rows(panel):
    return panel.where(F.col("ano") == TRAIN_YEAR)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each numeric feature over 2023 panel rows; kept unless it has no value."""
    model = feat.MedianImputer(inputCols=list(SPEC.numeric)).fit(_train_rows(feature_panel(spark, data_dir)))
    rows = [(c, v, v is not None) for c, v in model.fills().items()]
    return spark.createDataFrame(rows, "feature string, fill_value double, kept boolean")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each kept feature after imputation."""
    train = _train_rows(feature_panel(spark, data_dir))
    imputer = feat.MedianImputer(inputCols=list(SPEC.numeric)).fit(train)
    kept = [c for c, v in imputer.fills().items() if v is not None]
    scaler = feat.PopulationScaler(inputCols=kept).fit(imputer.transform(train))
    rows = [(c, m, s) for c, (m, s) in scaler.stats().items()]
    return spark.createDataFrame(rows, "feature string, mean double, scale double")


def _category_model(train):
    from pyspark.ml import Pipeline
    return Pipeline(stages=feat.category_stages(SPEC.categorical)).fit(train)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot of each category seen in 2023 (text order, NULL last)."""
    model = _category_model(_train_rows(feature_panel(spark, data_dir)))
    return spark.createDataFrame(feat.category_slots(model, SPEC.categorical),
                                 "feature string, category string, slot int")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the model vector's slots: kept numeric features, then one-hot slots."""
    train = _train_rows(feature_panel(spark, data_dir))
    imputer = feat.MedianImputer(inputCols=list(SPEC.numeric)).fit(train)
    numeric = [c for c, v in imputer.fills().items() if v is not None]
    cats = _category_model(train)
    names = feat.slot_names(cats, numeric, SPEC.categorical)
    return spark.createDataFrame([(i, n, s) for i, (n, s) in enumerate(names)],
                                 "position int, name string, source_column string")


def _fit_and_score(spark, data_dir, make, scale=False, keep=("id_aluno", "alfabetizado")):
    panel = materialized_panel(spark, data_dir)
    train = M.labelled(panel, TRAIN_YEAR)
    test = M.labelled(panel, TEST_YEAR)
    model = M.fit(make(train.count()), train, SPEC, scale=scale)
    return model, test, M.score(model, test, list(keep))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on scaled 2023 features; 2024 probabilities."""
    return _fit_and_score(spark, data_dir, lambda n: M.logistic_regression(n), scale=True)[2]


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-tree random forest on 2023 features; 2024 probabilities."""
    return _fit_and_score(spark, data_dir, lambda n: M.random_forest())[2]


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untuned boosted trees (400 rounds, rate 0.08, depth 6) on 2023; 2024 probabilities."""
    return _fit_and_score(spark, data_dir, lambda n: M.boosted_trees(**BOOSTED_DEFAULTS))[2]


def model_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save a fitted boosted-tree pipeline, reload it, and score 2024 with both."""
    model, test, before = _fit_and_score(spark, data_dir, lambda n: M.boosted_trees(**BOOSTED_DEFAULTS),
                                         keep=("id_aluno",))
    target = path or run_folder(spark, "model")
    model.write().overwrite().save(target)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(target)
    after = M.score(reloaded, test, ["id_aluno"], "prob_after")
    return before.withColumnRenamed("prob_alfabetizado", "prob_before").join(after, "id_aluno")


def candidate_models(boosted: dict | None = None) -> dict:
    settings = boosted or BOOSTED_DEFAULTS
    return {
        "majority_baseline": lambda n: None,
        "logistic_regression": lambda n: M.logistic_regression(n),
        "random_forest": lambda n: M.random_forest(),
        "boosted_trees": lambda n: M.boosted_trees(**settings),
    }


def _cv_rows(spark, data_dir, budget=400_000):
    panel = materialized_panel(spark, data_dir)
    rows = M.labelled(panel, TRAIN_YEAR)
    sample_units = M.whole_group_sample(rows, budget)
    folds = M.stratified_group_kfold(sample_units)
    return panel, sample_units, folds


def compare_candidate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of held-out AUC of four candidates on the same grouped folds."""
    _, rows, folds = _cv_rows(spark, data_dir)
    fold_auc = M.cross_validate(rows, folds, candidate_models(), SPEC, scale_for=["logistic_regression"],
                                parallelism=3)
    return M.summarize_folds(fold_auc)


def draw_settings(n: int = 12, seed: int = 42) -> list[dict]:
    """n distinct settings from the search space, drawn with a fixed seed."""
    rng = random.Random(seed)
    keys = list(SEARCH_SPACE)
    seen, out = set(), []
    while len(out) < n:
        pick = tuple(rng.choice(SEARCH_SPACE[k]) for k in keys)
        if pick not in seen:
            seen.add(pick)
            out.append(dict(zip(keys, pick)))
    return out


SETTING_COLUMNS = ("trial int, n_trees int, learning_rate double, max_depth int, min_rows_per_leaf int, row_share double, "
                   "column_share double, auc_mean double, chosen boolean")


def _search(spark, rows, folds, n_settings, rounds=None):
    """(table of the tried settings, chosen setting) of a random search on grouped folds."""
    settings = [s | ({"rounds": rounds} if rounds else {}) for s in draw_settings(n_settings)]
    fold_auc = M.search_boosting(rows, folds, [Boosting(**s) for s in settings], SPEC)
    summary = {r.model: r.auc_mean for r in M.summarize_folds(fold_auc).collect()}
    best = max(range(len(settings)), key=lambda i: (summary.get(str(i)) or float("-inf"), -i))
    out = [(i, s["rounds"], float(s["learning_rate"]), s["max_depth"], s["min_rows"], float(s["row_share"]),
            float(s["column_share"]), summary.get(str(i)), i == best) for i, s in enumerate(settings)]
    return spark.createDataFrame(out, SETTING_COLUMNS), settings[best]


def _search_report(tried: DataFrame) -> DataFrame:
    """One row: the tried settings in order, and the chosen one."""
    setting = F.struct(*[c for c in tried.columns if c != "chosen"])
    return tried.agg(F.sort_array(F.collect_list(setting)).alias("tried"), F.first(F.when(F.col("chosen"), setting), True).alias("chosen"))


def tune_boosted_trees(spark: SparkSession, data_dir: str, n_settings: int = 12, out_dir: str | None = None,
                       rounds: int | None = None) -> DataFrame:
    """Random search of boosted-tree settings by mean grouped held-out AUC; no refit.

    The tried settings and the chosen one are written as JSON under ``out_dir``. ``rounds``
    replaces the drawn numbers of rounds.
    """
    from riskpanel.operators import evaluate as E
    _, rows, folds = _cv_rows(spark, data_dir)
    tried, _ = _search(spark, rows, folds, n_settings, rounds)
    E.write_report(_search_report(tried), f"{out_dir or run_folder(spark, 'tuning')}/metrics")
    return tried


def _year_metrics(predictions: DataFrame) -> dict[str, DataFrame]:
    from riskpanel.operators import evaluate as E
    return {split: E.metric_panel(predictions.where(F.col("ano") == year), "alfabetizado", "prob_alfabetizado", "peso_aluno")
            for split, year in (("train", TRAIN_YEAR), ("test", TEST_YEAR))}


def _save_and_score(spark, panel, estimator, out, scale=False) -> DataFrame:
    """Fit on all labelled rows of 2023, save the pipeline and write the predictions for both years."""
    train = M.labelled(panel, TRAIN_YEAR)
    make = estimator if callable(estimator) else lambda n: estimator
    M.fit(make(train.count()), train, SPEC, scale=scale).write().overwrite().save(f"{out}/model")
    preds = M.score(PipelineModel.load(f"{out}/model"), panel.where(F.col("alfabetizado").isNotNull()), PRED_KEYS)
    preds.write.mode("overwrite").partitionBy("ano").parquet(f"{out}/predictions")
    return read_by_year(spark, f"{out}/predictions")


def train_tuned_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_settings: int = 12,
                      rounds: int | None = None) -> DataFrame:
    """Search boosted-tree settings on 2023, refit the chosen one on all of 2023, and score 2024.

    Writes, under ``out_dir``, the pipeline, the predictions and a JSON report with the tried
    settings, the chosen one and the metrics of both years.
    """
    from riskpanel.operators import evaluate as E
    out = out_dir or run_folder(spark, "tuned")
    panel, rows, folds = _cv_rows(spark, data_dir)
    tried, chosen = _search(spark, rows, folds, n_settings, rounds)
    written = _save_and_score(spark, panel, M.boosted_trees(**chosen), out)
    report = E.nested_report(_year_metrics(written))
    E.write_report(report.withColumn("k", F.lit(1)).join(F.broadcast(_search_report(tried).withColumn("k", F.lit(1))), "k").drop("k"),
                   f"{out}/metrics")
    return written.where(F.col("ano") == TEST_YEAR).select(*PRED_KEYS, "prob_alfabetizado")


def chosen_model(spark: SparkSession, trained: str) -> str:
    """The candidate with the best cross-validated AUC of a training job, the baseline aside."""
    ranked = spark.read.parquet(f"{trained}/cv_auc").where(F.col("model") != "majority_baseline")
    return ranked.orderBy(F.col("auc_mean").desc_nulls_last(), "model").first()["model"]


def train_score_temporal(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         candidates: dict | None = None) -> DataFrame:
    """Choose a model by grouped cross-validation on 2023, refit it on all of 2023
    (unweighted) and score every labelled 2024 pupil out of time.

    Writes, under ``out_dir``: the predictions (partitioned by year), the fitted
    pipeline, the per-candidate cross-validated AUC and the nested metric report.
    """
    from riskpanel.operators import evaluate as E
    out = out_dir or run_folder(spark, "training")
    panel, rows, folds = _cv_rows(spark, data_dir)
    candidates = candidates or candidate_models()
    cv = M.summarize_folds(M.cross_validate(rows, folds, candidates, SPEC, scale_for=["logistic_regression"],
                                            parallelism=3))
    cv.write.mode("overwrite").parquet(f"{out}/cv_auc")
    chosen = chosen_model(spark, out)
    written = _save_and_score(spark, panel, candidates[chosen], out, scale=chosen == "logistic_regression")
    E.write_report(E.nested_report(_year_metrics(written)), f"{out}/metrics")
    print(f"training outputs in {out}; chosen model: {chosen}")
    return written.where(F.col("ano") == TEST_YEAR).select(*PRED_KEYS, "prob_alfabetizado")


_TRAINED: dict = {}


def trained_folder(spark: SparkSession, data_dir: str) -> str:
    """Where ``train_score_temporal`` saved its outputs for ``data_dir``; it runs once in a session."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _TRAINED:
        out = run_folder(spark, "training")
        train_score_temporal(spark, data_dir, out)
        _TRAINED[key] = out
    return _TRAINED[key]


def score_year(spark: SparkSession, panel: DataFrame, model_path: str, year: int, out_path: str) -> DataFrame:
    """Score every panel row of ``year`` with a saved pipeline (labels carried, unused) and
    replace only that year's partition of the predictions table."""
    model = PipelineModel.load(model_path)
    rows = panel.where(F.col("ano") == year)
    preds = M.score(model, rows, PRED_KEYS)
    (preds.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ano").parquet(out_path))
    return read_by_year(spark, out_path).where(F.col("ano") == year).select(*PRED_KEYS, "prob_alfabetizado")


def score_batch(spark: SparkSession, data_dir: str, year: int = TEST_YEAR, model_path: str | None = None,
                out_path: str | None = None) -> DataFrame:
    """Score a new assessment year with a saved pipeline, by default that of ``train_score_temporal``."""
    path = model_path or f"{trained_folder(spark, data_dir)}/model"
    return score_year(spark, materialized_panel(spark, data_dir), path, year, out_path or run_folder(spark, "predictions"))


def history_ablation(spark: SparkSession, data_dir: str, budget: int = 600_000) -> DataFrame:
    """AUC with and without the previous-year municipal outcome, on identical folds."""
    from riskpanel.operators.decide import coverage_check
    panel = materialized_panel(spark, data_dir)
    cohort = M.labelled(panel, TEST_YEAR)
    cohort = M.whole_group_sample(cohort, budget)
    history = previous_outcome(read_table(spark, data_dir, "outcome_history"), 2023).drop("rede")
    cohort = left_enrich(cohort, history, ["id_municipio"], "previous outcome")
    coverage_check(cohort, "taxa_municipal_2023").collect()
    folds = M.group_kfold(cohort)
    settings = HISTORY_BOOSTED
    with_history = SPEC.with_extra_numeric(*HISTORY_FEATURES, cohort=TEST_YEAR)
    make = (lambda n: M.boosted_trees(**settings))
    aucs = M.cross_validate(cohort, folds, {"base": (make, SPEC), "history": (make, with_history)}, SPEC,
                            parallelism=3)
    per_fold = (aucs.where(F.col("model") == "base").select("fold", F.col("auc").alias("auc_base"))
                .join(aucs.where(F.col("model") == "history").select("fold", F.col("auc").alias("auc_with_history")), "fold")
                .withColumn("gain", F.col("auc_with_history") - F.col("auc_base")))
    mean = per_fold.agg(F.lit(None).cast("int").alias("fold"), F.avg("auc_base").alias("auc_base"),
                        F.avg("auc_with_history").alias("auc_with_history"), F.avg("gain").alias("gain"))
    return per_fold.select("fold", "auc_base", "auc_with_history", "gain").unionByName(mean)


# Reference SQL (DuckDB) for the modelling jobs whose result is exact.

_CURRENT_PRESENT_SQL = """
select * exclude (_pos) from (
  select *, row_number() over (partition by id_aluno order by carregado_em desc) as _pos
  from pupil_results) where _pos = 1 and presenca = 'Presente'
"""

TEMPORAL_SPLIT_SQL = f"""
select id_aluno, ano, case when ano = 2023 then 'train' else 'test' end as split
from ({_CURRENT_PRESENT_SQL}) where ano in (2023, 2024)
"""

_LABELLED_SQL = "select * from ({src}) where ano = {year} and alfabetizado is not null"

MAJORITY_BASELINE_SQL = f"""
with tr as ({_LABELLED_SQL.format(src=_CURRENT_PRESENT_SQL, year=2023)}),
m as (select case when count(*) filter (where alfabetizado) > count(*) filter (where not alfabetizado)
             then 1.0 else 0.0 end as p from tr)
select t.id_aluno, t.alfabetizado, m.p as prob_alfabetizado
from ({_LABELLED_SQL.format(src=_CURRENT_PRESENT_SQL, year=2024)}) t, m
"""

SAMPLE_ROWS_SQL = f"""
select id_aluno, id_municipio from ({_LABELLED_SQL.format(src=_CURRENT_PRESENT_SQL, year=2024)})
order by md5('42:' || id_aluno::varchar), id_aluno limit 30000
"""

SAMPLE_WHOLE_GROUPS_SQL = f"""
with u as ({_LABELLED_SQL.format(src=_CURRENT_PRESENT_SQL, year=2023)}),
g as (select id_municipio, count(*) as n from u group by id_municipio),
c as (select id_municipio, coalesce(sum(n) over (order by md5('42:' || id_municipio), id_municipio
        rows between unbounded preceding and 1 preceding), 0) as before from g)
select u.id_aluno, u.id_municipio, u.alfabetizado from u join c using (id_municipio) where c.before < 400000
"""

_NUMERIC_UNION = " union all ".join(
    f"select '{c}' as feature, {c}::double as x from p" for c in SPEC.numeric)

IMPUTE_MEDIAN_SQL = f"""
with p as (select * from ({FEATURE_PANEL_SQL_REF}) where ano = 2023),
l as ({_NUMERIC_UNION})
select feature, median(x) as fill_value, count(x) > 0 as kept from l group by feature
"""

STANDARDIZE_SQL = f"""
with p as (select * from ({FEATURE_PANEL_SQL_REF}) where ano = 2023),
l as ({_NUMERIC_UNION}),
m as (select feature, median(x) as med from l group by feature having count(x) > 0),
f as (select l.feature, coalesce(l.x, m.med) as x from l join m using (feature))
select feature, avg(x) as mean, case when stddev_pop(x) = 0 then 1.0 else stddev_pop(x) end as scale
from f group by feature
"""

ONE_HOT_SQL = f"""
with p as (select * from ({FEATURE_PANEL_SQL_REF}) where ano = 2023),
l as (select distinct 'rede' as feature, rede as category from p
      union select distinct 'regiao', regiao from p
      union select distinct 'sigla_uf', sigla_uf from p)
select feature, category, (row_number() over (partition by feature order by category nulls last) - 1)::int as slot
from l
"""
