"""Explanations of a fitted pipeline: permutation importance and tree attributions.

Permutation importance rescores the sample once per (feature, repeat) with that one
raw column's values moved between rows by a seeded shuffle; all rescored copies are
stacked in one DataFrame and measured in one grouped AUC query.

Tree attributions are path-dependent Shapley values (Lundberg, Erion and Lee,
arXiv:1802.03888) of a boosted-tree model, in log-odds. For one leaf with path
features U (|U| = d), z_j says whether the row follows every split on j along the path
and p_j is the product of the training-cover ratios of those splits; the leaf adds
``v * (z_i - p_i) * sum_S w(|S|, d) * prod_{j in S} z_j * prod_{j not in S} p_j`` to
feature i (S over U without i, w(s, d) = s!(d-s-1)!/d!). Because z is 0/1, each leaf has
at most 2^d patterns, whose contributions are tabulated once per model; a row then only
looks its pattern up. Rows with the same feature vector share attributions, so only
distinct vectors are explained (Spark deduplicates them) and the result joins back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.operators.boosting import area_under_curve
from riskpanel.operators.models import held_out_auc, score
from riskpanel.operators.trees import Ensemble, Tree, goes_left
from riskpanel.session import ensure_checkpoint_dir, ship_package

def ensemble_from_nodes(nodes: pd.DataFrame, weights: Sequence[float], n_features: int,
                        scale: float = 2.0) -> Ensemble:
    """Build the ensemble from a saved tree model's node table (one row per node)."""
    trees = []
    for _, grp in nodes.sort_values(["treeID", "id"]).groupby("treeID", sort=True):
        n = int(grp["id"].max()) + 1
        left = np.full(n, -1)
        right = np.full(n, -1)
        feature = np.full(n, -1)
        threshold = np.zeros(n)
        cats = [None] * n
        value = np.zeros(n)
        cover = np.zeros(n)
        for r in grp.itertuples(index=False):
            i = int(r.id)
            left[i], right[i] = int(r.leftChild), int(r.rightChild)
            value[i] = float(r.prediction)
            cover[i] = float(r.cover)
            if left[i] >= 0:
                feature[i] = int(r.featureIndex)
                bounds = list(r.leftCategoriesOrThreshold)
                if int(r.numCategories) >= 0:
                    cats[i] = np.array(bounds, dtype=float)
                else:
                    threshold[i] = float(bounds[0])
        trees.append(Tree(left, right, feature, threshold, cats, value, cover))
    return Ensemble(trees, np.asarray(weights, dtype=float), scale, n_features)


def load_ensemble(spark, model_dir: str, weights: Sequence[float], n_features: int,
                  scale: float = 2.0) -> Ensemble:
    """Read the node table of a saved tree-ensemble model (its size is the model's)."""
    nodes = (spark.read.parquet(f"{model_dir}/data")
             .select("treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
                     F.coalesce(F.col("nodeData.impurityStats")[0], F.col("nodeData.rawCount").cast("double")).alias("cover"),
                     "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold",
                     "nodeData.split.numCategories")
             .toPandas())
    return ensemble_from_nodes(nodes, weights, n_features, scale)


# ---------------------------------------------------------------- leaf tables


@dataclass
class LeafTable:
    features: np.ndarray      # unique path features (d)
    conditions: list          # per path feature: list of (node, went_left)
    table: np.ndarray         # (2^d, d) contributions, already times weight * scale * value
    tree: int


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])


def _pattern_table(p: np.ndarray) -> np.ndarray:
    """(2^d, d): Shapley value of each path feature for every 0/1 pattern of z."""
    d = len(p)
    if d == 0:
        return np.zeros((1, 0))
    patterns = ((np.arange(2 ** d)[:, None] >> np.arange(d)[None, :]) & 1).astype(float)
    w = _shapley_weights(d)
    out = np.zeros((2 ** d, d))
    for i in range(d):
        acc = np.zeros((2 ** d, d))
        acc[:, 0] = 1.0
        for j in range(d):
            if j == i:
                continue
            step = acc * p[j]
            step[:, 1:] += patterns[:, j:j + 1] * acc[:, :-1]
            acc = step
        out[:, i] = (patterns[:, i] - p[i]) * (acc @ w)
    return out


def leaf_tables(ens: Ensemble) -> list[LeafTable]:
    tables = []
    for ti, (weight, t) in enumerate(zip(ens.weights, ens.trees)):
        stack = [(0, [])]
        while stack:
            node, path = stack.pop()
            if t.left[node] < 0:
                feats: dict[int, list] = {}
                ratio: dict[int, float] = {}
                for parent, child, went_left in path:
                    f = int(t.feature[parent])
                    feats.setdefault(f, []).append((parent, went_left))
                    ratio[f] = ratio.get(f, 1.0) * (t.cover[child] / t.cover[parent] if t.cover[parent] else 0.0)
                order = sorted(feats)
                p = np.array([ratio[f] for f in order])
                table = _pattern_table(p) * (ens.scale * weight * t.value[node])
                tables.append(LeafTable(np.array(order, dtype=int), [feats[f] for f in order], table, ti))
                continue
            stack.append((int(t.left[node]), path + [(node, int(t.left[node]), True)]))
            stack.append((int(t.right[node]), path + [(node, int(t.right[node]), False)]))
    return tables


def attributions(ens: Ensemble, tables: list[LeafTable], x: np.ndarray) -> np.ndarray:
    """(rows, n_features) log-odds contributions; each row sums to raw - base."""
    phi = np.zeros((len(x), ens.n_features))
    for lt in tables:
        d = len(lt.features)
        if d == 0:
            continue
        t = ens.trees[lt.tree]
        pattern = np.zeros(len(x), dtype=int)
        for k, conds in enumerate(lt.conditions):
            ok = np.ones(len(x), dtype=bool)
            for node, went_left in conds:
                left = goes_left(t, node, x)
                ok &= left if went_left else ~left
            pattern |= ok.astype(int) << k
        phi[:, lt.features] += lt.table[pattern]
    return phi


# ---------------------------------------------------------------- Spark jobs


def explain_vectors(vectors: DataFrame, ens: Ensemble, key: str = "vec") -> DataFrame:
    """(vec, contributions) for each distinct feature vector, computed in tasks with the
    ensemble broadcast (its size is the model's, independent of the data)."""
    spark = vectors.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ens)
    cache: dict = {}

    def run(batches):
        model = shared.value
        tables = cache.get("t")
        if tables is None:
            tables = cache["t"] = leaf_tables(model)
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf[key].to_numpy()).astype(float)
            phi = attributions(model, tables, x)
            yield pd.DataFrame({key: list(x), "contributions": list(phi)})

    return vectors.select(key).distinct().mapInPandas(run, f"{key} array<double>, contributions array<double>")


def attribution_table(rows: DataFrame, ens: Ensemble, slot_names: Sequence[str], unit: str = "id_aluno",
                      features_col: str = "features") -> DataFrame:
    """Long (unit, feature, value, contribution, base_value): one row per unit and slot."""
    from pyspark.ml.functions import vector_to_array
    spark = rows.sparkSession
    vecs = rows.select(unit, vector_to_array(features_col).alias("vec"))
    explained = explain_vectors(vecs, ens)
    joined = vecs.join(explained, "vec")
    names = spark.createDataFrame([(i, n) for i, n in enumerate(slot_names)], "pos int, feature string")
    long = joined.select(unit, F.posexplode(F.arrays_zip("vec", "contributions")).alias("pos", "vc"))
    return (long.join(F.broadcast(names), "pos")
            .select(unit, "feature", F.col("vc.vec").alias("value"), F.col("vc.contributions").alias("contribution"),
                    F.lit(ens.base_value()).alias("base_value")))


def attribution_importance(attrs: DataFrame, top: int = 15) -> DataFrame:
    """Mean absolute contribution per feature; the ``top`` largest, ranked (ties by name)."""
    means = attrs.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs"))
    # one row per feature: a global window over the feature list
    ranked = means.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_abs").desc(), "feature")).cast("int"))
    return ranked.where(F.col("rank") <= top).select("rank", "feature", "mean_abs")


def attribution_points(attrs: DataFrame, importance: DataFrame, unit: str = "id_aluno") -> DataFrame:
    return attrs.join(F.broadcast(importance.select("feature")), "feature", "left_semi") \
        .select(unit, "feature", "value", "contribution")


def exemplar_positions(scored: DataFrame, score: str, unit: str = "id_aluno") -> DataFrame:
    """Rows at 0-based positions floor(n/100) ('low') and n - ceil(n/100) ('high') by
    (score, unit). Meant for bounded samples: the position window spans the sample."""
    n = scored.count()
    low, high = n // 100, n - math.ceil(n / 100)
    pos = F.row_number().over(Window.orderBy(F.col(score).asc(), F.col(unit).asc())) - 1
    picked = scored.withColumn("position", pos.cast("long")).where(F.col("position").isin(low, high))
    return picked.select(F.when(F.col("position") == low, "low").otherwise("high").alias("which"), "position",
                         unit, F.col(score).alias("p"))


def worked_examples(attrs: DataFrame, exemplars: DataFrame, top: int = 9, unit: str = "id_aluno") -> DataFrame:
    """Per exemplar: 'base', the ``top`` largest |contribution| (ties by name), 'other'."""
    mine = attrs.join(F.broadcast(exemplars.select("which", unit)), unit)
    ranked = mine.withColumn("_r", F.row_number().over(
        Window.partitionBy("which").orderBy(F.abs("contribution").desc(), "feature")))
    tops = ranked.where(F.col("_r") <= top).select("which", unit, F.col("_r").cast("int").alias("line"),
                                                    "feature", "contribution")
    rest = (ranked.where(F.col("_r") > top).groupBy("which", unit)
            .agg(F.sum("contribution").alias("contribution"))
            .select("which", unit, F.lit(top + 1).alias("line"), F.lit("other").alias("feature"), "contribution"))
    base = (mine.groupBy("which", unit).agg(F.first("base_value").alias("contribution"))
            .select("which", unit, F.lit(0).alias("line"), F.lit("base").alias("feature"), "contribution"))
    return base.unionByName(tops).unionByName(rest).orderBy("which", "line")


def permutation_importance(model, rows: DataFrame, features: Sequence[str], repeats: int = 5, seed: int = 42, unit: str = "id_aluno",
                           label: str = "label") -> DataFrame:
    """Mean and population spread of the AUC drop when one raw feature is shuffled.

    Each (feature, repeat) pairs the rows in their base order with the rows in a
    seeded shuffled order; the values of that feature move along those pairs.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    base_order = F.md5(F.concat(F.lit(f"{seed}:"), F.col(unit).cast("string")))
    base = rows.select(unit, label, *features).withColumn(
        "_pos", F.row_number().over(Window.orderBy(base_order, unit)) - 1).checkpoint()
    grid = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.lit(k).alias("k"), F.col(f).cast("string").alias("donor"))
                               for f in features for k in range(1, repeats + 1)])).alias("g")
    order = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("f"), F.col("k").cast("string"), F.col(unit).cast("string")))
    # Only the moved values are shuffled; the sample itself, whose size is a parameter, goes to them.
    donors = base.select(unit, grid).select(unit, "g.*").withColumn(
        "_pos", F.row_number().over(Window.partitionBy("f", "k").orderBy(order, unit)) - 1).drop(unit)
    permuted = donors.join(F.broadcast(base), "_pos").withColumns(
        {c: F.when(F.col("f") == c, F.col("donor").cast(base.schema[c].dataType)).otherwise(F.col(c)) for c in features})
    scored = score(model, permuted, ["f", "k", label], "prob")
    baseline = held_out_auc(score(model, base, [label], "prob"), []).first()["auc"]

    def auc(copy: pd.DataFrame) -> pd.DataFrame:  # one shuffled copy of the sample
        area = area_under_curve(copy["prob"].to_numpy(), np.ones(len(copy)), copy[label].to_numpy())
        return pd.DataFrame({"f": copy["f"].iloc[:1], "auc": [area]})

    drops = scored.groupBy("f", "k").applyInPandas(auc, "f string, auc double").withColumn("drop", F.lit(baseline) - F.col("auc"))
    return (drops.groupBy(F.col("f").alias("feature"))
            .agg(F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std"))
            .orderBy(F.col("importance_mean").desc(), "feature"))
