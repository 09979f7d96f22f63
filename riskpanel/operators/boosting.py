"""Boosted trees and random forests on counted feature vectors.

The features of a panel describe schools and municipalities, so that many millions of rows
share some thousand feature vectors. Of each vector, training needs only how many rows have
it and how many of these are positive. Spark counts that in one pass over the rows. The
counted vectors, cut into bins, are then small enough to go to every task, where trees grow
from histograms of gradients: one task for each boosted model, or for some trees of a
forest. All models of a search grow side by side in a single job.

Spark cuts the vectors into bins, one byte for each feature, so the driver only passes on
compressed bytes. The trees stay in files: a forest can have many millions of nodes, which
reach the tasks a few trees at a time.

Boosting needs every vector in each round. Neighbours that differ in their first feature only,
as those of schools in one municipality do, are summed before the other features are looked at,
so that a round over millions of vectors takes about a second. Beyond ``MAX_VECTORS`` different
ones (rows with features of their own) Spark's own boosted trees are trained on the counted vectors.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.operators.trees import Ensemble, Tree
from riskpanel.session import ensure_checkpoint_dir, run_folder, ship_package

MAX_VECTORS = 4_000_000
MAX_SEARCHED = 200_000  # in each part of a fold, as the folds of a search reach every task
RUN_BLOCK = 50_000
RUNS_FROM = 20_000  # vectors; fewer are summed one by one
MAX_BINS = 64
HISTOGRAM_CELLS = 4_000_000
FOREST_CELLS = 1_000_000
TREES_IN_PART = 8
KNOWN_VECTORS = 100_000  # remembered by a task that scores rows
NODE_FIELDS = ["left", "right", "feature", "threshold", "value", "cover"]
NODE_SCHEMA = "tree int, node int, left int, right int, feature int, threshold double, value double, cover double"


@dataclass(frozen=True)
class Boosting:
    """Log-loss boosting; each tree sees a share of the rows and columns, and ``l2`` shrinks its leaves."""

    rounds: int = 400
    learning_rate: float = 0.08
    max_depth: int = 6
    min_rows: int = 20
    row_share: float = 1.0
    column_share: float = 1.0
    l2: float = 0.0
    seed: int = 42


@dataclass(frozen=True)
class Forest:
    """Trees on samples of the rows, each node choosing among the square root of all columns."""

    trees: int = 200
    max_depth: int = 16
    min_rows: int = 20
    row_share: float = 0.5
    seed: int = 42


# ---------------------------------------------------------------- growing


def cuts(values: np.ndarray, rows: np.ndarray, max_bins: int = MAX_BINS) -> np.ndarray:
    """Borders of at most ``max_bins`` bins of similar row counts; the values are sorted and differ."""
    last = np.arange(len(values) - 1)
    if len(values) > max_bins:
        rows = np.cumsum(rows.astype(float))
        last = np.unique(np.searchsorted(rows, rows[-1] * np.arange(1, max_bins) / max_bins))
        last = last[last < len(values) - 1]
    return (values[last] + values[last + 1]) / 2


def bins_of(x: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    bins = np.zeros(x.shape, np.uint8 if max(map(len, edges), default=0) < 256 else np.int32)
    for f, e in enumerate(edges):
        bins[:, f] = np.searchsorted(e, x[:, f], side="left")
    return bins


class Binned:
    """Feature vectors cut into bins of similar row counts, with the counts of all and of positive rows."""

    def __init__(self, x: np.ndarray, n: np.ndarray, positive: np.ndarray, max_bins: int = MAX_BINS):
        edges = []
        for column in x.T:
            values, of = np.unique(column, return_inverse=True)
            edges.append(cuts(values, np.bincount(of, n), max_bins))
        self._set(edges, bins_of(x, edges), n, positive)

    @classmethod
    def unpacked(cls, edges: list[np.ndarray], blocks: Sequence[bytes]) -> "Binned":
        """From what ``packed`` made of counted vectors."""
        parts = [np.frombuffer(zlib.decompress(b), np.uint8).reshape(-1, len(edges) + 16) for b in blocks]
        table = np.concatenate(parts)
        n, positive = (np.ascontiguousarray(table[:, at:at + 8]).view(float).ravel() for at in (0, 8))
        data = cls.__new__(cls)
        data._set(edges, np.ascontiguousarray(table[:, 16:]), n, positive)
        return data

    def _set(self, edges: list[np.ndarray], bins: np.ndarray, n: np.ndarray, positive: np.ndarray) -> None:
        self.edges, self.bins, self.n, self.positive = edges, bins, n.astype(float), positive.astype(float)
        sizes = np.array([len(e) + 1 for e in edges])
        self.starts = np.cumsum(sizes) - sizes
        self.total = int(sizes.sum())
        self.feature = np.repeat(np.arange(len(sizes)), sizes)
        self.last = np.zeros(self.total, bool)
        self.last[self.starts + sizes - 1] = True
        self.by_runs = len(bins) >= RUNS_FROM and len(edges) > 1

    @cached_property
    def codes(self) -> np.ndarray:
        return self.bins + self.starts

    @cached_property
    def common(self) -> np.ndarray:
        """The commonest bin of each feature, which follows from the others and need not be summed."""
        return self.starts + np.array([np.bincount(b).argmax() for b in self.bins.T], dtype=np.int64)

    @cached_property
    def others(self) -> tuple[np.ndarray, np.ndarray]:
        """Vector and bin of all entries outside the commonest bins."""
        rows, columns = np.nonzero(self.codes != self.common)
        return rows, self.codes[rows, columns]

    @cached_property
    def first_bins(self) -> np.ndarray:
        return np.ascontiguousarray(self.bins[:, 0])

    @cached_property
    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each vector differs from the one before in more than the first feature, its run of
        such neighbours, and for each run the bins outside the commonest ones, padded with ``total``."""
        new = np.ones(len(self.bins), bool)
        for start in range(1, len(new), RUN_BLOCK):
            part = self.bins[start - 1:start + RUN_BLOCK, 1:]
            new[start:start + RUN_BLOCK] = (part[1:] != part[:-1]).any(axis=1)
        first = np.flatnonzero(new)
        blocks = []
        for start in range(0, len(first), RUN_BLOCK):
            codes = (self.bins[first[start:start + RUN_BLOCK], 1:] + self.starts[1:]).astype(np.int32)
            codes[codes == self.common[1:]] = self.total
            codes.sort(axis=1)
            blocks.append(codes[:, :int((codes < self.total).sum(axis=1).max(initial=0))])
        widest = max(b.shape[1] for b in blocks)
        return new, np.cumsum(new) - 1, np.concatenate([np.pad(b, ((0, 0), (0, widest - b.shape[1])), constant_values=self.total) for b in blocks])

    def _run_histograms(self, at: np.ndarray, k: int, weights: Sequence[np.ndarray]) -> list[np.ndarray]:
        """``histograms`` by way of neighbours that share a node and all features but the first."""
        new, run_of, codes = self.runs
        inside = np.flatnonzero(at >= 0)
        size = len(self.edges[0]) + 1
        cells = at[inside] * size + self.first_bins[inside]
        begins = new.copy()
        begins[1:] |= at[1:] != at[:-1]
        first = np.flatnonzero(begins)
        kept = np.flatnonzero(at[first] >= 0)
        run, node = run_of[first[kept]], at[first[kept]]
        parts = [np.add.reduceat(w, first)[kept] for w in weights]
        out = [np.zeros(k * (self.total + 1)) for _ in weights]
        for start in range(0, len(node), RUN_BLOCK):
            block = slice(start, start + RUN_BLOCK)
            entries = (codes[run[block]] + (node[block] * (self.total + 1))[:, None]).ravel()
            for sums, w in zip(out, parts):
                sums += np.bincount(entries, np.repeat(w[block], codes.shape[1]), len(sums))
        for i, (w, part) in enumerate(zip(weights, parts)):
            sums = np.ascontiguousarray(out[i].reshape(k, -1)[:, :self.total])
            sums[:, :size] = np.bincount(cells, w[inside], k * size).reshape(k, size)
            whole = np.bincount(node, part, k)
            sums[:, self.common[1:]] = whole[:, None] - np.add.reduceat(sums, self.starts, axis=1)[:, 1:]
            out[i] = sums
        return out

    def histograms(self, at: np.ndarray, k: int, weights: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Sums of each weight by node and bin; ``at`` is each vector's node, or -1."""
        if self.by_runs:
            return self._run_histograms(at, k, weights)
        rows, entries = self.others
        inside = at[rows] >= 0
        rows = rows[inside]
        cells = at[rows] * self.total + entries[inside]
        out = []
        for w in weights:
            sums = np.bincount(cells, w[rows], k * self.total).reshape(k, self.total)
            whole = np.bincount(at[at >= 0], w[at >= 0], k)
            sums[:, self.common] = whole[:, None] - np.add.reduceat(sums, self.starts, axis=1)
            out.append(sums)
        return out

    def child_histograms(self, at: np.ndarray, cover: np.ndarray, parents: Sequence[np.ndarray],
                         weights: Sequence[np.ndarray]) -> list[np.ndarray]:
        """``histograms`` of pairs of children: the smaller one is summed, the other is what is left of the parent."""
        pair = np.arange(len(cover) // 2)
        smaller = 2 * pair + (cover[1::2] < cover[::2])
        place = np.full(len(cover) + 1, -1)
        place[smaller] = pair
        out = []
        for own, parent in zip(self.histograms(place[at], len(pair), weights), parents):
            sums = np.empty((len(cover), self.total))
            sums[smaller], sums[smaller ^ 1] = own, parent - own
            out.append(sums)
        return out

    def left_sums(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums over each bin and those before it in its feature, and over each node."""
        running = sums.cumsum(axis=1)
        before = running[:, self.starts] - sums[:, self.starts]
        ends = np.append(self.starts[1:], self.total) - 1
        return running - before[:, self.feature], running[:, ends[:1]]


def grow(data: Binned, g: np.ndarray, h: np.ndarray, n: np.ndarray, max_depth: int, min_rows: int, l2: float,
         columns) -> tuple[Tree, np.ndarray]:
    """One tree, level by level, and the leaf of every vector.

    Splits maximise the drop in squared gradient over curvature; leaves hold gradient over
    curvature. ``columns(k)`` says which features each of k nodes may use.
    """
    fields = {name: [value] for name, value in zip(NODE_FIELDS, (-1, -1, -1, 0.0, 0.0, float(n.sum())))}
    fields["value"][0] = g.sum() / (h.sum() + l2) if h.sum() else 0.0
    node, level, parents = np.zeros(len(g), np.int64), [0], None
    for _ in range(max_depth):
        below = []
        width = max(1, HISTOGRAM_CELLS // data.total)
        for start in range(0, len(level), width):
            part = np.array(level[start:start + width])
            place = np.full(len(fields["left"]), -1)
            place[part] = np.arange(len(part))
            at = place[np.minimum(node, len(place) - 1)]
            if parents:
                sums = data.child_histograms(at, np.array(fields["cover"])[part], parents, (g, h, n))
            else:
                sums = data.histograms(at, len(part), (g, h, n))
            (gl, g_all), (hl, h_all), (nl, n_all) = map(data.left_sums, sums)
            gr, hr = g_all - gl, h_all - hl
            allowed = ~data.last & (nl >= min_rows) & (n_all - nl >= min_rows) & (hl > 1e-9) & (hr > 1e-9)
            allowed &= columns(len(part))[:, data.feature]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(allowed, gl ** 2 / (hl + l2) + gr ** 2 / (hr + l2) - g_all ** 2 / (h_all + l2), 0.0)
            best = gain.argmax(axis=1)
            split = np.flatnonzero(gain[np.arange(len(part)), best] > 1e-9)
            if not len(split):
                continue
            first = len(fields["left"])
            for i, k in enumerate(split):
                at_node, cut = part[k], best[k]
                f = int(data.feature[cut])
                fields["left"][at_node], fields["right"][at_node] = first + 2 * i, first + 2 * i + 1
                fields["feature"][at_node] = f
                fields["threshold"][at_node] = float(data.edges[f][cut - data.starts[f]])
                for gs, hs, ns in ((gl[k, cut], hl[k, cut], nl[k, cut]), (gr[k, cut], hr[k, cut], n_all[k, 0] - nl[k, cut])):
                    for name, value in zip(NODE_FIELDS, (-1, -1, -1, 0.0, gs / (hs + l2), ns)):
                        fields[name].append(value)
                    below.append(len(fields["left"]) - 1)
            child = np.full(len(part), -1)
            child[split] = first + 2 * np.arange(len(split))
            moved = np.flatnonzero((at >= 0) & (child[at] >= 0))
            k = at[moved]
            f = data.feature[best]
            node[moved] = child[k] + (data.bins[moved, f[k]] > (best - data.starts[f])[k])
        if not below:
            break
        parents = [s[split] for s in sums] if data.by_runs and max(len(level), len(below)) <= width else None
        level = below
    arrays = {name: np.array(values, float if name in NODE_FIELDS[3:] else np.int64) for name, values in fields.items()}
    return Tree(**arrays, left_categories=None), node


def boost(data: Binned, settings: Boosting) -> Iterator[Tree]:
    """The trees whose sum is the log-odds; the first is a single leaf with the overall log-odds."""
    rng = np.random.default_rng(settings.seed)
    n, positive = data.n, data.positive
    base = float(np.log((positive.sum() + 0.5) / (n.sum() - positive.sum() + 0.5)))
    yield _leaf(base, float(n.sum()))
    score, width = np.full(len(n), base), len(data.starts)
    for _ in range(settings.rounds):
        mine = np.ones((1, width), bool)
        if settings.column_share < 1:
            mine[:] = False
            mine[0, rng.choice(width, max(1, round(settings.column_share * width)), replace=False)] = True
        kept, hits = n, positive
        if settings.row_share < 1:
            hits = rng.binomial(positive.astype(int), settings.row_share).astype(float)
            kept = hits + rng.binomial((n - positive).astype(int), settings.row_share)
        p = 1 / (1 + np.exp(-score))
        tree, leaf = grow(data, hits - kept * p, kept * p * (1 - p), kept, settings.max_depth, settings.min_rows,
                          settings.l2, lambda k: np.broadcast_to(mine, (k, width)))
        tree.value *= settings.learning_rate
        score += tree.value[leaf]
        yield tree


def plant(data: Binned, settings: Forest, number: int) -> Tree:
    """One tree of a forest, whose leaves hold the share of positive rows.

    Histograms cover only the features that a node may use, so a deep level with many
    thousand nodes stays small.
    """
    rng = np.random.default_rng([settings.seed, number])
    width = len(data.edges)
    choice = max(1, round(width ** 0.5))
    hits = rng.binomial(data.positive.astype(int), settings.row_share).astype(float)
    kept = hits + rng.binomial((data.n - data.positive).astype(int), settings.row_share)
    drawn = np.flatnonzero(kept)
    bins, hits, kept = data.bins[drawn], hits[drawn], kept[drawn]
    size = max(map(len, data.edges)) + 1
    borders = np.array([np.pad(e, (0, size - len(e))) for e in data.edges])
    enough = max(settings.min_rows, 1)

    levels, start = [], 0
    value, cover = np.array([hits.sum() / kept.sum() if len(kept) else 0.0]), np.array([kept.sum()])
    at = np.zeros(len(drawn), np.int64)  # each vector's node in the level, or -1 below a leaf
    for depth in range(settings.max_depth + 1):
        k = len(value)
        left, feature, threshold = np.full(k, -1), np.full(k, -1), np.zeros(k)
        levels.append((left, feature, threshold, value, cover))
        start += k
        if depth == settings.max_depth:
            break
        values, covers, below, found = [], [], np.full(len(at), -1), 0
        step = max(1, FOREST_CELLS // (choice * size))
        for first in range(0, k, step):
            m = min(step, k - first)
            usable = np.nonzero(rng.random((m, width)).argsort(axis=1) < choice)[1].reshape(m, choice)
            mine = np.flatnonzero((at >= first) & (at < first + m))
            node, g, n = at[mine] - first, hits[mine], kept[mine]
            gl, nl = np.empty((m, choice, size)), np.empty((m, choice, size))
            for c in range(choice):
                cell = node * size + bins[mine, usable[node, c]]
                gl[:, c] = np.bincount(cell, g, m * size).reshape(m, size).cumsum(axis=1)
                nl[:, c] = np.bincount(cell, n, m * size).reshape(m, size).cumsum(axis=1)
            g_all, n_all = (np.bincount(node, w, m)[:, None, None] for w in (g, n))
            gr, nr = g_all - gl, n_all - nl
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where((nl >= enough) & (nr >= enough), gl ** 2 / nl + gr ** 2 / nr - g_all ** 2 / n_all, 0.0)
            gain = gain.reshape(m, -1)
            best = gain.argmax(axis=1)
            split = np.flatnonzero(gain[np.arange(m), best] > 1e-9)
            column, cut = np.divmod(best, size)
            by = usable[np.arange(m), column]
            here = split, column[split], cut[split]
            left[first + split] = start + 2 * (found + np.arange(len(split)))
            feature[first + split], threshold[first + split] = by[split], borders[by[split], cut[split]]
            covers.append(np.stack([nl[here], nr[here]], axis=1).ravel())
            values.append(np.stack([gl[here], gr[here]], axis=1).ravel() / covers[-1])
            child = np.full(m, -1)
            child[split] = 2 * (found + np.arange(len(split)))
            moved = np.flatnonzero(child[node] >= 0)
            node = node[moved]
            below[mine[moved]] = child[node] + (bins[mine[moved], by[node]] > cut[node])
            found += len(split)
        if not found:
            break
        value, cover, at = np.concatenate(values), np.concatenate(covers), below
    left, feature, threshold, value, cover = map(np.concatenate, zip(*levels))
    return Tree(left, np.where(left < 0, -1, left + 1), feature, threshold, None, value, cover)


def _leaf(value: float, cover: float) -> Tree:
    one = np.array([-1])
    return Tree(one, one, one, np.zeros(1), None, np.array([value]), np.array([cover]))


def area_under_curve(score: np.ndarray, n: np.ndarray, positive: np.ndarray) -> float | None:
    """Share of (positive, negative) pairs of rows in the right order, ties counting half."""
    _, of = np.unique(score, return_inverse=True)
    hits, misses = np.bincount(of, positive), np.bincount(of, n - positive)
    pairs = hits.sum() * misses.sum()
    return float((hits * (np.cumsum(misses) - misses / 2)).sum() / pairs) if pairs else None


# ---------------------------------------------------------------- Spark


def counted_vectors(rows: DataFrame, features: str = "features", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """(by..., vector, n, positive) for each different feature vector."""
    return rows.groupBy(*by, vector_to_array(features).alias("vector")).agg(
        F.count("*").alias("n"), F.sum(F.col(label).cast("double")).alias("positive"))


def merged_vectors(counted: DataFrame, features: str = "features", by: Sequence[str] = ()) -> DataFrame:
    """``counted_vectors`` of rows that already stand for ``n`` rows, ``positive`` of them positive."""
    return counted.groupBy(*by, vector_to_array(features).alias("vector")).agg(
        F.sum("n").alias("n"), F.sum("positive").alias("positive"))


def weighted_rows(counted: DataFrame, features: str = "features", label: str = "label", weight: str = "weight") -> DataFrame:
    """(vector, features, label, weight): for each counted vector a row of either label, weighted by its rows."""
    sides = F.explode(F.array(F.struct(F.lit(1.0).alias("y"), F.col("positive").alias("w")),
                              F.struct(F.lit(0.0).alias("y"), (F.col("n") - F.col("positive")).alias("w")))).alias("c")
    return counted.select("*", sides).where("c.w > 0").select(
        "vector", array_to_vector("vector").alias(features), F.col("c.y").alias(label), F.col("c.w").alias(weight))


def packed(counted: DataFrame) -> tuple[list[np.ndarray], list[bytes]]:
    """Borders of the bins of each feature, and compressed blocks of binned vectors with their counts.

    The vectors are in the order of ``_arrays``, in which neighbours are alike.
    """
    def cut(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("value")
        return pd.DataFrame({"feature": part["feature"].iloc[:1], "edges": [cuts(part["value"].to_numpy(), part["n"].to_numpy())]})

    values = counted.select(F.posexplode("vector").alias("feature", "value"), "n").groupBy("feature", "value").agg(F.sum("n").alias("n"))
    found = values.groupBy("feature").applyInPandas(cut, "feature int, edges array<double>").collect()
    edges = [np.array(r["edges"], float) for r in sorted(found, key=lambda r: r["feature"])]

    def pack(batches):
        for batch in batches:
            if len(batch):
                counts = batch[["n", "positive"]].to_numpy(float).copy().view(np.uint8)
                table = np.concatenate([counts, bins_of(np.stack(batch["vector"].to_numpy()), edges)], axis=1)
                yield pd.DataFrame({"block": [zlib.compress(table.tobytes())]})

    blocks = counted.orderBy(F.reverse("vector")).mapInPandas(pack, "block binary").collect()
    return edges, [bytes(r["block"]) for r in blocks]


def _arrays(counted: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors in a fixed order with their counts."""
    x = np.stack(counted["vector"].to_numpy()).astype(float)
    order = np.lexsort(x.T)
    return x[order], counted["n"].to_numpy()[order], counted["positive"].to_numpy()[order]


def _frame(trees: Iterator[Tree], first: int) -> Iterator[pd.DataFrame]:
    for i, t in enumerate(trees, first):
        yield pd.DataFrame({"part": i // TREES_IN_PART, "tree": i, "node": np.arange(len(t.left)), **{name: getattr(t, name) for name in NODE_FIELDS}})


def search(folds: Sequence[tuple[DataFrame, DataFrame]], settings: Sequence[Boosting]) -> DataFrame:
    """(trial, fold, auc) of every setting on every (training, held-out) pair of counted vectors, in one job."""
    spark = folds[0][0].sparkSession
    ship_package(spark)
    tables = []
    for pair in folds:
        if any(part.count() > MAX_SEARCHED for part in pair):
            raise ValueError(f"more than {MAX_SEARCHED} different feature vectors; fit and score each setting as an estimator")
        tables.append([_arrays(part.toPandas()) for part in pair])
    shared = spark.sparkContext.broadcast(tables)

    def run(batches):
        for tasks in batches:
            for trial, fold in zip(tasks["trial"], tasks["fold"]):
                train, test = shared.value[fold]
                trees = list(boost(Binned(*train), settings[trial]))
                score = Ensemble(trees, np.ones(len(trees)), 1.0, train[0].shape[1]).raw(test[0])
                yield pd.DataFrame({"trial": [trial], "fold": [fold], "auc": [area_under_curve(score, *test[1:])]})

    # The longest first, so that no task starts a long fit when the others are done.
    order = sorted(range(len(settings)), key=lambda t: -settings[t].rounds * 2 ** settings[t].max_depth)
    tasks = [(t, f) for t in order for f in range(len(folds))]
    rdd = spark.sparkContext.parallelize(tasks, len(tasks))
    return spark.createDataFrame(rdd, "trial int, fold int").mapInPandas(run, "trial int, fold int, auc double")


class CountedTrees(Estimator):
    """Fits boosted trees or a forest to the counted feature vectors of the training rows."""

    def __init__(self, settings: Boosting | Forest, features: str = "features", label: str = "label"):
        super().__init__()
        self.settings, self.features, self.label = settings, features, label

    def _fit(self, dataset: DataFrame) -> Model:
        ensure_checkpoint_dir(dataset.sparkSession)
        return self.fit_counted(counted_vectors(dataset, self.features, self.label).checkpoint())

    def fit_counted(self, counted: DataFrame) -> Model:
        """Fit to the result of ``counted_vectors``, which is read several times."""
        spark, settings = counted.sparkSession, self.settings
        ship_package(spark)
        forest = isinstance(settings, Forest)
        if not forest and counted.count() > MAX_VECTORS:
            return self._fit_on_rows(counted)
        edges, blocks = packed(counted)
        shared = spark.sparkContext.broadcast((edges, blocks))
        tasks = min(settings.trees, 32) if forest else 1

        def run(batches):
            for batch in batches:
                for task in batch["id"]:
                    data = Binned.unpacked(*shared.value)
                    if not forest:
                        yield from _frame(boost(data, settings), 0)
                    else:
                        for number in range(task * settings.trees // tasks, (task + 1) * settings.trees // tasks):
                            yield from _frame(iter([plant(data, settings, number)]), number)

        path = run_folder(spark, "trees")
        grown = spark.range(0, tasks, 1, tasks).mapInPandas(run, f"part int, {NODE_SCHEMA}")
        grown.write.partitionBy("part").parquet(path)
        return CountedTreesModel(_read_nodes(spark, path), "mean" if forest else "log-odds", len(edges), self.features)

    def _fit_on_rows(self, counted: DataFrame) -> Model:
        """Spark's own boosted trees, on two weighted rows for each vector."""
        s = self.settings
        return GBTClassifier(featuresCol=self.features, labelCol=self.label, weightCol="weight", maxDepth=s.max_depth,
                             subsamplingRate=s.row_share, seed=s.seed, maxIter=s.rounds, stepSize=s.learning_rate,
                             featureSubsetStrategy=str(s.column_share) if s.column_share < 1 else "all").fit(weighted_rows(counted, self.features, self.label).drop("vector"))


def _read_nodes(spark, path: str) -> DataFrame:
    return spark.read.schema(f"{NODE_SCHEMA}, part int").parquet(path)


class _ModelWriter(MLWriter):
    def __init__(self, model: "CountedTreesModel"):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.table.repartition("part").write.partitionBy("part").parquet(f"{path}/nodes")


class _ModelReader(MLReader):
    def load(self, path: str) -> "CountedTreesModel":
        model = DefaultParamsReader(CountedTreesModel).load(path)
        model.table = _read_nodes(self.sparkSession, f"{path}/nodes").fillna(0, ["part"])
        return model


def _reached(left: np.ndarray, feature: np.ndarray, number: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row of ``x`` reaches."""
    node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    while True:
        below = left[node]
        inner = below >= 0
        if not inner.any():
            return number[node]
        node = np.where(inner, below + (x[rows, feature[node]] > number[node]), node)


class CountedTreesModel(Model, MLWritable, MLReadable):
    """Adds ``probability``. A task scores each different vector once, as long as it remembers it.

    ``table`` has a row for each node. The driver passes on packed trees only, a few at a time.
    """

    result = Param(Params._dummy(), "result", "what the trees add up to: log-odds, or shares to be averaged")
    width = Param(Params._dummy(), "width", "number of features")
    features = Param(Params._dummy(), "features", "column of feature vectors")

    def __init__(self, table: DataFrame | None = None, result: str = "log-odds", width: int = 0, features: str = "features"):
        super().__init__()
        self.table = table
        self._set(result=result, width=width, features=features)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    @property
    def nodes(self) -> pd.DataFrame:
        """All nodes at once; meant for boosted trees, which are small."""
        return self.table.drop("part").toPandas()

    def _parts(self) -> list:
        """Broadcasts of a few compressed trees each, packed in tasks, so that the driver holds no nodes.

        A tree is (child, feature, number) arrays. The right child follows the left one; ``number``
        is a leaf's value or else the threshold.
        """
        def pack(nodes: pd.DataFrame) -> pd.DataFrame:
            nodes = nodes.sort_values(["tree", "node"])
            starts = np.flatnonzero(np.diff(nodes["tree"].to_numpy())) + 1
            columns = [nodes["left"].to_numpy(np.int32), nodes["feature"].to_numpy(np.int16), nodes["number"].to_numpy()]
            trees = [zlib.compress(pickle.dumps(t), 1) for t in zip(*(np.split(c, starts) for c in columns))]
            return pd.DataFrame({"part": nodes["part"].iloc[:1].to_numpy(), "trees": [trees]})

        number = F.when(F.col("left") < 0, F.col("value")).otherwise(F.col("threshold")).alias("number")
        packed_trees = (self.table.select("part", "tree", "node", "left", "feature", number)
                        .groupBy("part").applyInPandas(pack, "part int, trees array<binary>"))
        context = self.table.sparkSession.sparkContext
        shared = {r["part"]: context.broadcast([bytes(t) for t in r["trees"]]) for r in packed_trees.toLocalIterator()}
        return [shared[part] for part in sorted(shared)]

    def ensemble(self) -> Ensemble:
        trees = []
        nodes = self.nodes.sort_values(["tree", "node"])
        cuts = np.flatnonzero(np.diff(nodes["tree"].to_numpy())) + 1
        for columns in zip(*(np.split(nodes[name].to_numpy(), cuts) for name in NODE_FIELDS)):
            trees.append(Tree(**dict(zip(NODE_FIELDS, columns)), left_categories=None))
        scale = 1.0 if self.getOrDefault("result") == "log-odds" else 1.0 / len(trees)
        return Ensemble(trees, np.ones(len(trees)), scale, self.getOrDefault("width"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        shared = self._parts()
        log_odds = self.getOrDefault("result") == "log-odds"
        trees: list = []  # unpacked once in a task
        known: dict = {}  # results of earlier batches

        @F.pandas_udf("double")
        def positive(vectors: pd.Series) -> pd.Series:
            if not len(vectors):
                return pd.Series([], dtype=float)
            x = np.ascontiguousarray(np.stack(vectors.to_numpy()), dtype=float)
            _, first, of = np.unique(x.view([("", f"V{x.shape[1] * 8}")]).ravel(), return_index=True, return_inverse=True)
            if not trees:
                trees.extend(pickle.loads(zlib.decompress(tree)) for part in shared for tree in part.value)
            keys = [row.tobytes() for row in x[first]]
            if len(known) > KNOWN_VECTORS:
                known.clear()
            new = [i for i, key in enumerate(keys) if key not in known]
            different, raw = x[first[new]], np.zeros(len(new))
            for tree in trees:
                raw += _reached(*tree, different)
            known.update(zip([keys[i] for i in new], 1 / (1 + np.exp(-raw)) if log_odds else raw * (1.0 / len(trees))))
            return pd.Series(np.array([known[key] for key in keys])[of])

        p = positive(vector_to_array(self.getOrDefault("features")))
        return dataset.withColumn("_positive", p).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("_positive"), F.col("_positive")))).drop("_positive")
