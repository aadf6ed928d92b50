"""A quality classifier: histogram gradient-boosted trees over document statistics.

Trees are fitted on a bounded sample of labelled documents and flattened into
arrays, which tasks walk for all rows and trees of a batch at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.statistics import COUNTS, labelled_statistics, shares, text_counts

MAX_TRAINING_ROWS = 20_000


@dataclass
class BoostedTrees:
    """Complete binary trees as arrays: node ``i`` of a tree has children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    cut: np.ndarray      # (trees, inner nodes); rows above the cut go right
    value: np.ndarray    # (trees, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        offset = np.arange(trees) * inner
        rows = np.arange(len(x))[:, None]
        node = np.zeros((len(x), trees), dtype=np.int64)
        for _ in range((inner + 1).bit_length() - 1):
            at = node + offset
            node = 2 * node + 1 + (x[rows, self.feature.take(at)] > self.cut.take(at))
        leaf = node - inner + np.arange(trees) * (inner + 1)
        return 1 / (1 + np.exp(-(self.base + self.value.take(leaf).sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              bins: int = 64, penalty: float = 1.0, least_rows: int = 5) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss, choosing cuts from histograms of ``bins`` bins.

    With no rows, or one label only, every score is the smoothed share of label 1.
    """
    n, width = x.shape
    inner = 2 ** depth - 1
    mean = (y.sum() + 1) / (n + 2) if n else 0.5
    model = BoostedTrees(float(np.log(mean / (1 - mean))), np.zeros((trees, inner), dtype=np.int64),
                         np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not n or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(edges[j], x[:, j], side="left") for j in range(width)])
    margin = np.full(n, model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-9)
            for j in range(width):
                slot = (node - first) * bins + binned[j]
                g, h, c = (np.bincount(slot, w, count * bins).reshape(count, bins).cumsum(axis=1)
                           for w in (slope, bend, None))
                g_all, h_all, c_all = g[:, -1:], h[:, -1:], c[:, -1:]
                gain = (g ** 2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty)
                        - g_all ** 2 / (h_all + penalty))
                gain[(c < least_rows) | (c_all - c < least_rows)] = 0
                gain = gain[:, :len(edges[j])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                for k in np.flatnonzero(gain.max(axis=1) > best):
                    best[k] = gain[k, at[k]]
                    model.feature[t, first + k], model.cut[t, first + k] = j, edges[j][at[k]]
            node = 2 * node + 1 + (x[np.arange(n), model.feature[t, node]] > model.cut[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
        model.value[t] = rate * g / (h + penalty)
        margin += model.value[t, leaf]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                  max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Trees that tell label 1 from 0, fitted on about ``max_rows`` of the labelled ``docs``."""
    rows = labelled_statistics(docs, labels, label, max_rows)
    return fit_trees(shares(rows[COUNTS]).to_numpy(), rows["label"].to_numpy(dtype="float64"))


def quality_score(model: BoostedTrees) -> Callable[[Column], Column]:
    """A column function: the score of a whole text, 0 to 1; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        counts = pd.DataFrame([text_counts(t or b"") for t in texts], columns=COUNTS)
        return pd.Series(model.score(shares(counts).to_numpy()))

    return lambda text: score(text.cast("binary"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` that score at least ``least_score`` with a model trained on the labelled ones."""
    model = train_quality(docs, labels)
    return docs.where(quality_score(model)(F.col("text")) >= least_score)
