import itertools
import math

import numpy as np
import pandas as pd
import pytest

from riskpanel.operators import explain as X


def toy_ensemble():
    # one depth-3 tree over features 0..2 (feature 1 used twice on a path) and one stump
    nodes = pd.DataFrame([
        # treeID, id, prediction, leftChild, rightChild, cover, featureIndex, bounds, numCategories
        (0, 0, 0.0, 1, 2, 100.0, 0, [0.5], -1),
        (0, 1, 0.0, 3, 4, 60.0, 1, [0.3], -1),
        (0, 2, 0.0, 5, 6, 40.0, 2, [0.0], 2),
        (0, 3, 1.5, -1, -1, 20.0, -1, [], -1),
        (0, 4, 0.0, 7, 8, 40.0, 1, [0.8], -1),
        (0, 5, -2.0, -1, -1, 10.0, -1, [], -1),
        (0, 6, 0.5, -1, -1, 30.0, -1, [], -1),
        (0, 7, 0.25, -1, -1, 25.0, -1, [], -1),
        (0, 8, -0.75, -1, -1, 15.0, -1, [], -1),
        (1, 0, 0.0, 1, 2, 100.0, 2, [1.0], 2),
        (1, 1, 0.4, -1, -1, 70.0, -1, [], -1),
        (1, 2, -0.9, -1, -1, 30.0, -1, [], -1),
    ], columns=["treeID", "id", "prediction", "leftChild", "rightChild", "cover", "featureIndex",
                "leftCategoriesOrThreshold", "numCategories"])
    return X.ensemble_from_nodes(nodes, [1.0, 0.5], n_features=3, scale=2.0)


def brute_force(ens, x):
    def cond(t, node, S):
        if t.left[node] < 0:
            return t.value[node]
        f = t.feature[node]
        if f in S:
            left = X.goes_left(t, node, x[None, :])[0]
            return cond(t, t.left[node] if left else t.right[node], S)
        l, r = t.left[node], t.right[node]
        return (t.cover[l] * cond(t, l, S) + t.cover[r] * cond(t, r, S)) / t.cover[node]

    def value(S):
        return ens.scale * sum(w * cond(t, 0, S) for w, t in zip(ens.weights, ens.trees))

    n = ens.n_features
    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for size in range(n):
            for S in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(n - size - 1) / math.factorial(n)
                phi[i] += w * (value(set(S) | {i}) - value(set(S)))
    return phi


@pytest.mark.parametrize("x", [[0.2, 0.1, 0.0], [0.2, 0.5, 1.0], [0.9, 0.9, 0.0], [0.7, 0.3, 1.0]])
def test_tree_shap_equals_brute_force_and_adds_up(x):
    ens = toy_ensemble()
    xs = np.array([x], dtype=float)
    phi = X.attributions(ens, X.leaf_tables(ens), xs)[0]
    assert np.allclose(phi, brute_force(ens, xs[0]), atol=1e-12)
    assert ens.base_value() + phi.sum() == pytest.approx(ens.raw(xs)[0], abs=1e-12)


def test_attributions_on_a_fitted_boosted_model(spark, tmp_path):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import Vectors
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        a, b, unused = rng.random(), rng.random(), rng.random()
        rows.append((i, float(a + 0.3 * b + 0.2 * rng.random() > 0.8), Vectors.dense([a, b, unused])))
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id_aluno", T.LongType()), T.StructField("label", T.DoubleType()),
                           T.StructField("features", VectorUDT())])
    df = spark.createDataFrame(rows, schema)
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1, featureSubsetStrategy="all").fit(df)
    path = str(tmp_path / "gbt")
    model.write().overwrite().save(path)
    ens = X.load_ensemble(spark, path, model.treeWeights, 3)
    attrs = X.attribution_table(df, ens, ["a", "b", "unused"]).toPandas()
    sums = attrs.groupby("id_aluno")["contribution"].sum() + ens.base_value()
    raw = model.transform(df).select("id_aluno", vector_to_array("rawPrediction")[1].alias("r")).toPandas()
    raw = raw.set_index("id_aluno")["r"] * 2.0
    assert np.allclose(sums.sort_index().to_numpy(), raw.sort_index().to_numpy(), atol=1e-6)
    importance = model.featureImportances.toArray()
    if importance[2] == 0:
        assert attrs.loc[attrs.feature == "unused", "contribution"].abs().max() == 0
