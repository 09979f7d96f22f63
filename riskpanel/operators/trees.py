"""Trees and weighted sums of trees, as arrays that score many rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    left: np.ndarray        # child index or -1 at a leaf
    right: np.ndarray
    feature: np.ndarray     # split feature or -1
    threshold: np.ndarray   # continuous split: left when x <= threshold
    left_categories: list | None  # categorical split: left when x is one of these, else None; None without such splits
    value: np.ndarray       # node prediction
    cover: np.ndarray       # training rows reaching the node


def goes_left(t: Tree, node: int, x: np.ndarray) -> np.ndarray:
    col = x[:, t.feature[node]]
    cats = t.left_categories[node] if t.left_categories else None
    if cats is not None:
        return np.isin(col, cats)
    return col <= t.threshold[node]


def predict(t: Tree, x: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row reaches."""
    node, rows = np.zeros(len(x), dtype=int), np.arange(len(x))
    by_category = [i for i, c in enumerate(t.left_categories or []) if c is not None]
    while True:
        inner = t.left[node] >= 0
        if not inner.any():
            return t.value[node]
        left = x[rows, t.feature[node]] <= t.threshold[node]
        for n in by_category:
            here = node == n
            left[here] = goes_left(t, n, x[here])
        node = np.where(inner, np.where(left, t.left[node], t.right[node]), node)


@dataclass
class Ensemble:
    trees: list
    weights: np.ndarray
    scale: float            # result = scale * sum(weight * tree output)
    n_features: int

    def raw(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        for w, t in zip(self.weights, self.trees):
            out += w * predict(t, x)
        return self.scale * out

    def base_value(self) -> float:
        """The mean result over the training rows."""
        leaves = [t.left < 0 for t in self.trees]
        return float(self.scale * sum(w * (t.value[at] * t.cover[at]).sum() / t.cover[0]
                                      for w, t, at in zip(self.weights, self.trees, leaves)))
