"""Gradient-boosted trees that are fitted on a bounded sample and then evaluated as a column expression."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, lit

from strandloom.llm.columns import typed_literal

_TREES_SCHEMA = (
    "array<struct<features:array<int>, cuts:array<int>, leaves:array<double>>>"
)
_L2_PENALTY = 1.0
# Features are integers, and larger values are clipped to this maximum.
_MAX_FEATURE_VALUE = 63


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored in level order. The sum of leaf values is scaled to log-odds."""

    trees: list[dict[str, list]]
    depth: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on the logistic loss."""
        values = np.clip(features, 0, _MAX_FEATURE_VALUE)
        trees, margins = [], np.zeros(len(labels))
        for _ in range(n_trees):
            predicted = _sigmoid(margins)
            trees.append(
                _fit_tree(
                    values,
                    labels - predicted,
                    predicted * (1 - predicted),
                    depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], values, depth)
        return cls(trees, depth)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy with Platt scaling applied, so that its probabilities are calibrated on unseen data."""
        design = np.column_stack([self._margins(features), np.ones(len(labels))])
        n_positive = labels.sum()
        targets = np.where(
            labels,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        weights = np.zeros(2)
        for _ in range(25):
            predicted = _sigmoid(design @ weights)
            hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-3 * np.eye(
                2
            )
            weights += np.linalg.solve(hessian, design.T @ (targets - predicted))
        return replace(self, slope=float(weights[0]), intercept=float(weights[1]))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a feature matrix."""
        return _sigmoid(self.slope * self._margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Build the probability expression for a feature array, which should be a plain column or a bound value."""

        def leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (features[tree["features"][node]] > tree["cuts"][node]).cast(
                        "int"
                    )
                )

            node = aggregate(array_repeat(lit(0), self.depth), lit(0), descend)
            return tree["leaves"][node - (2**self.depth - 1)]

        margin = aggregate(
            typed_literal(self.trees, _TREES_SCHEMA),
            lit(0.0),
            lambda acc, tree: acc + leaf_value(tree),
        )
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features, self.depth) for tree in self.trees)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _predict_tree(
    tree: dict[str, list], features: np.ndarray, depth: int
) -> np.ndarray:
    rows = np.arange(len(features))
    nodes = np.zeros(len(features), int)
    for _ in range(depth):
        nodes = (
            2 * nodes
            + 1
            + (
                features[rows, np.take(tree["features"], nodes)]
                > np.take(tree["cuts"], nodes)
            )
        )
    return np.take(tree["leaves"], nodes - (2**depth - 1))


def _fit_tree(
    values: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> dict[str, list]:
    n_rows, n_features = values.shape
    nodes = np.zeros(n_rows, int)
    features = []
    thresholds = []
    for level in range(depth):
        shape = (2**level, n_features, _MAX_FEATURE_VALUE + 1)
        bins = np.ravel_multi_index(
            (nodes[:, None], np.arange(n_features), values), shape
        ).ravel()
        cum_residual, cum_hessian = (
            np.bincount(bins, np.repeat(weights, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        left_gain = cum_residual**2 / (cum_hessian + _L2_PENALTY)
        right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + _L2_PENALTY
        )
        feature, threshold = np.unravel_index(
            (left_gain + right_gain).reshape(shape[0], -1).argmax(axis=1), shape[1:]
        )
        nodes = 2 * nodes + (
            values[np.arange(n_rows), feature[nodes]] > threshold[nodes]
        )
        features += feature.tolist()
        thresholds += threshold.tolist()
    leaves = np.bincount(nodes, residuals, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + _L2_PENALTY
    )
    return {
        "features": features,
        "cuts": thresholds,
        "leaves": (learning_rate * leaves).round(5).tolist(),
    }
