import hashlib
import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from riskpanel.operators import segment as S
from riskpanel.plans import segments as Sg


@pytest.fixture(scope="module")
def points(spark, sf001):
    profiles = Sg._profiles(spark, sf001)
    return profiles, Sg._points(profiles)


def test_kmeans_fixed_point_and_seeded(spark, points):
    _, pts = points
    model = S.best_kmeans(pts, 3)
    got = S.assign(model, pts).select("id_municipio", "cluster", vector_to_array("features").alias("x")).toPandas()
    assert sorted(got.cluster.unique()) == [0, 1, 2]
    x = np.stack(got.x.to_numpy())
    means = np.stack([x[got.cluster == c].mean(0) for c in range(3)])
    dist = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    own = dist[np.arange(len(x)), got.cluster.to_numpy()]
    assert np.all(own <= dist.min(1) + 1e-9)
    again = S.assign(S.best_kmeans(pts, 3), pts).select("id_municipio", "cluster").toPandas()
    assert dict(zip(got.id_municipio, got.cluster)) == dict(zip(again.id_municipio, again.cluster))


def test_silhouette_and_segments(spark, sf001):
    rows = Sg.silhouette_by_k(spark, sf001).collect()
    assert [r.k for r in rows] == [3, 4, 5, 6]
    assert sum(r.chosen for r in rows) == 1
    assert all(-1 <= r.silhouette <= 1 for r in rows)
    profiles = Sg.cluster_profiles(spark, sf001).collect()
    rates = [r.taxa_2024 for r in profiles]
    assert rates == sorted(rates)
    mix = Sg.cluster_region_mix(spark, sf001).collect()
    for c in {r.cluster_ord for r in mix}:
        assert sum(r.share for r in mix if r.cluster_ord == c) == pytest.approx(1.0)


def test_silhouette_lone_point_scores_zero(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id_municipio", T.StringType()), T.StructField("cluster", T.IntegerType()),
                           T.StructField("features", VectorUDT())])
    df = spark.createDataFrame([("a", 0, Vectors.dense([0.0])), ("b", 0, Vectors.dense([1.0])),
                                ("c", 1, Vectors.dense([10.0]))], schema)
    # a: a=1, b=10 -> 0.9; b: a=1, b=9 -> 8/9; c alone -> 0
    assert S.silhouette(df) == pytest.approx((0.9 + 8 / 9 + 0) / 3)


def test_silhouette_measures_a_sample_against_all_points(spark):
    import numpy as np
    from pyspark.ml.linalg import Vectors
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, 1.5, (20, 2)) for c in (0, 3, 6)])
    own = np.repeat([0, 1, 2], 20)
    df = spark.createDataFrame([(f"{i:02}", int(c), Vectors.dense(v)) for i, (c, v) in enumerate(zip(own, x))],
                               ["id_municipio", "cluster", "features"])
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    scores = []
    for i, c in enumerate(own):
        a = distance[i, own == c].sum() / 19
        b = min(distance[i, own == o].mean() for o in range(3) if o != c)
        scores.append((b - a) / max(a, b))
    order = sorted(range(60), key=lambda i: hashlib.md5(f"42:{i:02}".encode()).hexdigest())
    assert S.silhouette(df, sample_size=15) == pytest.approx(np.mean([scores[i] for i in order[:15]]))
    assert S.silhouette(df) == pytest.approx(np.mean(scores))


def test_agreement_of_starts_equals_pair_counting(spark, points):
    from itertools import combinations
    _, pts = points
    runs = S.kmeans_runs(pts, 4, starts=4)
    kept = S.best_run(runs)[1]
    labels = {}
    for _, start, model in runs:
        labels[start] = {r.id_municipio: r.cluster for r in S.assign(model, pts).collect()}
    got = {r.start: r.agreement for r in S.start_agreement(pts, runs).collect()}
    pairs = list(combinations(sorted(labels[kept]), 2))
    for start, own in labels.items():
        a = [labels[kept][x] == labels[kept][y] for x, y in pairs]
        b = [own[x] == own[y] for x, y in pairs]
        both, chance = sum(x and y for x, y in zip(a, b)), sum(a) * sum(b) / len(pairs)
        assert got[start] == pytest.approx((both - chance) / ((sum(a) + sum(b)) / 2 - chance))
    assert got[kept] == 1


def test_segment_stability(spark, sf001):
    rows = Sg.segment_stability(spark, sf001).collect()
    assert [r.start for r in rows] == list(range(1, 11))
    best = min(rows, key=lambda r: (r.wcss, r.start))
    assert [r.start for r in rows if r.kept] == [best.start] and best.agreement == 1
    assert all(r.agreement <= 1 for r in rows)
