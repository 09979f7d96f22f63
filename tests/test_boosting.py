import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from riskpanel.operators import boosting as B
from riskpanel.operators import explain as X
from riskpanel.operators.trees import Ensemble
from riskpanel.plans import modeling as Mo


def counted(n=200, seed=0):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n).round(1), rng.integers(0, 2, n), rng.normal(size=n), np.ones(n)])
    rows = rng.integers(1, 30, n)
    return x, rows, rng.binomial(rows, 1 / (1 + np.exp(-2 * x[:, 0] - x[:, 1])))


def test_first_split_is_the_best_of_all():
    x, n, positive = counted()
    g, h = positive - n * 0.4, n * 0.24
    tree, leaf = B.grow(B.Binned(x, n, positive, 1000), g, h, n, 1, 20, 1.5, lambda k: np.ones((k, 4), bool))

    def gain(left):
        return sum(g[part].sum() ** 2 / (h[part].sum() + 1.5) for part in (left, ~left))

    cuts = [(f, v) for f in range(4) for v in np.unique(x[:, f])
            if min(n[x[:, f] <= v].sum(), n[x[:, f] > v].sum()) >= 20]
    best = max(gain(x[:, f] <= v) for f, v in cuts)
    left = x[:, tree.feature[0]] <= tree.threshold[0]
    assert gain(left) == pytest.approx(best)
    assert tree.value[1] == pytest.approx(g[left].sum() / (h[left].sum() + 1.5))
    assert (leaf == np.where(left, 1, 2)).all() and tree.cover.tolist() == [n.sum(), n[left].sum(), n[~left].sum()]


def test_trees_score_as_they_were_grown():
    x, n, positive = counted()
    data = B.Binned(x, n, positive)
    trees = list(B.boost(data, B.Boosting(rounds=30, max_depth=4, row_share=0.7, column_share=0.7)))
    assert all((t.left < 0).sum() <= 16 and t.cover[t.left >= 0].min(initial=99) >= 20 for t in trees[1:])
    score = Ensemble(trees, np.ones(len(trees)), 1.0, 4).raw(x)
    assert B.area_under_curve(score, n, positive) > 0.8
    forest = [B.plant(data, B.Forest(trees=20, max_depth=8), i) for i in range(20)]
    shares = Ensemble(forest, np.ones(20), 1 / 20, 4).raw(x)
    assert 0 <= shares.min() and shares.max() <= 1 and B.area_under_curve(shares, n, positive) > 0.8


def test_neighbours_are_summed_together(monkeypatch):
    rng = np.random.default_rng(3)
    places = np.column_stack([rng.normal(size=(40, 3)).round(1), rng.integers(0, 2, (40, 2))])
    x = np.column_stack([np.tile(np.arange(25.0), 40), np.repeat(places, 25, axis=0)])
    n = rng.integers(1, 30, len(x))
    positive = rng.binomial(n, 1 / (1 + np.exp(-x[:, 1] - x[:, 0] / 10)))
    settings = B.Boosting(rounds=8, max_depth=4, row_share=0.8)
    plain = list(B.boost(B.Binned(x, n, positive), settings))
    monkeypatch.setattr(B, "RUNS_FROM", 0)
    monkeypatch.setattr(B, "RUN_BLOCK", 7)
    data = B.Binned(x, n, positive)
    monkeypatch.setattr(B.Binned, "others", property(lambda data: pytest.fail("every vector was looked at for every feature")))
    joined = list(B.boost(data, settings))
    assert len(data.runs[2]) == len(np.unique(places, axis=0))
    scores = [Ensemble(trees, np.ones(9), 1.0, 6).raw(x) for trees in (plain, joined)]
    assert scores[1] == pytest.approx(scores[0], rel=1e-9)


def test_area_under_curve_counts_pairs():
    score, n, positive = np.array([0.1, 0.5, 0.5, 0.9]), np.array([3, 2, 2, 1]), np.array([1, 1, 0, 1])
    pos = np.repeat(score, positive)
    neg = np.repeat(score, n - positive)
    pairs = [(p > q) + 0.5 * (p == q) for p in pos for q in neg]
    assert B.area_under_curve(score, n, positive) == pytest.approx(np.mean(pairs))
    assert B.area_under_curve(score, n, n) is None


@pytest.fixture(scope="module")
def rows(spark):
    x, n, positive = counted(60)
    data = [(i * 100 + j, v.tolist(), float(j < p)) for i, (v, k, p) in enumerate(zip(x, n, positive)) for j in range(k)]
    return spark.createDataFrame(data, "id_aluno long, v array<double>, label double").withColumn("features", array_to_vector("v"))


@pytest.mark.parametrize("settings", [B.Boosting(rounds=20), B.Forest(trees=8)])
def test_saved_model_scores_alike_and_ignores_the_order_of_rows(spark, rows, tmp_path, settings):
    model = B.CountedTrees(settings).fit(rows)
    path = str(tmp_path / "model")
    PipelineModel(stages=[model]).write().overwrite().save(path)
    again = B.CountedTrees(settings).fit(rows.orderBy(F.rand(1)).repartition(3))

    def scores(m):
        return [r.p for r in m.transform(rows).select("id_aluno", vector_to_array("probability")[1].alias("p")).orderBy("id_aluno").collect()]

    assert scores(model) == scores(PipelineModel.load(path)) == scores(again)
    assert len(set(scores(model))) > 5


def test_many_vectors_are_left_to_sparks_own_trees(rows, monkeypatch):
    monkeypatch.setattr(B, "MAX_VECTORS", 10)
    for settings in (B.Boosting(rounds=3), B.Forest(trees=3)):
        scored = B.CountedTrees(settings).fit(rows).transform(rows)
        assert scored.where(vector_to_array("probability")[1].between(0, 1)).count() == rows.count()


def test_forest_of_many_vectors_stays_in_files_and_is_read_in_parts(rows, monkeypatch):
    settings = B.Forest(trees=20, max_depth=5)
    monkeypatch.setattr(B, "MAX_VECTORS", 10)
    monkeypatch.setattr(B.CountedTreesModel, "nodes", property(lambda model: pytest.fail("all nodes were gathered")))
    model = B.CountedTrees(settings).fit(rows)
    assert [len(part.value) for part in model._parts()] == [8, 8, 4]
    got = model.transform(rows).select("v", vector_to_array("probability")[1].alias("p")).distinct().toPandas()

    groups = rows.groupBy("v").agg(F.count("*").alias("n"), F.sum("label").alias("positive")).toPandas()
    x = np.stack(groups["v"].to_numpy())
    order = np.lexsort(x.T)
    data = B.Binned(x[order], groups["n"].to_numpy()[order], groups["positive"].to_numpy()[order])
    want = Ensemble([B.plant(data, settings, i) for i in range(20)], np.ones(20), 1 / 20, 4).raw(np.stack(got["v"].to_numpy()))
    assert got["p"].to_numpy() == pytest.approx(want)


def test_unused_feature_has_no_importance(spark, rows):
    names = ["a", "b", "c", "one"]
    wide = rows.select("id_aluno", "label", *[F.col("v")[i].alias(c) for i, c in enumerate(names)])
    from pyspark.ml.feature import VectorAssembler
    pipeline = PipelineModel(stages=[VectorAssembler(inputCols=names, outputCol="features"), B.CountedTrees(B.Boosting(rounds=20)).fit(rows)])
    got = {r.feature: r.importance_mean for r in X.permutation_importance(pipeline, wide, names, repeats=2).collect()}
    assert got["one"] == 0 and got["a"] > 0.05 and max(got, key=got.get) == "a"


def test_search_and_refit(spark, sf0001, tmp_path):
    scored = Mo.train_tuned_model(spark, sf0001, str(tmp_path), n_settings=3, rounds=10)
    report = spark.read.json(str(tmp_path / "metrics")).first()
    assert len(report.tried) == 3 and report.chosen.auc_mean == max(t.auc_mean for t in report.tried)
    assert report.test.plain.roc_auc > 0.5 and scored.where("prob_alfabetizado between 0 and 1").count() == scored.count()
    model = PipelineModel.load(str(tmp_path / "model")).stages[-1]
    assert model.nodes["tree"].max() == 10


def test_scoring_gathers_no_nodes(rows, monkeypatch):
    model = B.CountedTrees(B.Forest(trees=10, max_depth=5)).fit(rows)
    monkeypatch.setattr(type(rows), "toPandas", lambda df: pytest.fail("nodes were gathered"))
    assert all(isinstance(tree, bytes) for part in model._parts() for tree in part.value)
    assert model.transform(rows).where(vector_to_array("probability")[1].between(0, 1)).count() == rows.count()
