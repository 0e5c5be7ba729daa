"""Isolation forest anomaly detection: rows isolated by few random splits are anomalous.

Based on Liu, Ting and Zhou, "Isolation forest", 2008. Split thresholds lie within the range of a
tree's training sample, so a row far outside that range would score the same as one on its boundary.
To correct for this, each node also accounts for the probability that its split would have isolated
the row, had the row been in the sample.
"""

import math

import numpy as np


class IsolationForest:
    """An ensemble of random trees, each fitted on at most `rows_per_tree` rows of `features`.

    Trees are stored as arrays in which node `n` has children `2n + 1` and `2n + 2`.
    """

    def __init__(self, features: np.ndarray, trees: int, rows_per_tree: int, seed: int):
        rng = np.random.default_rng(seed)
        n_samples = min(rows_per_tree, len(features))
        self._height = max(n_samples - 1, 1).bit_length()
        self._usual_path = max(_average_path_length(n_samples), 1)
        shape = (trees, 2 << self._height)
        self._feature = np.full(shape, -1, np.int16)
        self._low, self._split, self._high, self._rest = np.zeros((4, *shape))
        for tree in range(trees):
            self._grow(
                tree,
                0,
                features[rng.choice(len(features), n_samples, replace=False)],
                rng,
            )

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        idx = tree, node
        low, high = rows.min(axis=0), rows.max(axis=0)
        candidate_features = np.flatnonzero(low < high)
        if not len(candidate_features) or node + 1 >= 1 << self._height:
            self._rest[idx] = _average_path_length(len(rows))
            return
        self._feature[idx] = feature = candidate_features[
            rng.integers(len(candidate_features))
        ]
        self._low[idx], self._high[idx] = low[feature], high[feature]
        self._split[idx] = rng.uniform(
            low[feature], np.nextafter(high[feature], -np.inf)
        )
        right_mask = rows[:, feature] > self._split[idx]
        self._grow(tree, 2 * node + 1, rows[~right_mask], rng)
        self._grow(tree, 2 * node + 2, rows[right_mask], rng)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. Inliers score about 0.5 or less."""
        row = np.arange(len(features))[:, None]
        tree = np.arange(len(self._feature))
        node = np.zeros((len(row), len(tree)), np.int64)
        path_length = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        for _ in range(self._height):
            idx = tree, node
            is_split = self._feature[idx] >= 0
            value = features[row, self._feature[idx]]
            low = self._low[idx]
            high = self._high[idx]
            extent = np.maximum(high, value) - np.minimum(low, value)
            path_length += survival_prob * is_split
            survival_prob *= np.divide(
                high - low, extent, out=np.ones(node.shape), where=is_split
            )
            node = np.where(is_split, 2 * node + 1 + (value > self._split[idx]), node)
        path_length += survival_prob * self._rest[tree, node]
        return 2 ** (-path_length.mean(axis=1) / self._usual_path)


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of `n_samples` rows."""
    if n_samples <= 2:
        return n_samples - 1
    return (
        2 * (math.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
    )
