"""Lightweight models trained on a bounded labelled sample and applied to the full dataset."""

from dataclasses import dataclass

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Linear:
    """Linear model that predicts log odds from a weighted sum of features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def followed_by(self, scaling: "Linear") -> "Linear":
        """Compose this model with a single-feature linear model applied to its output."""
        slope = scaling.weights[0]
        return Linear(self.weights * slope, float(self.bias * slope + scaling.bias))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    ridge=1.0,
) -> Linear:
    """Fit logistic regression by Newton's method, with a ridge penalty on standardised features."""
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std[std < 1e-9] = np.inf
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    penalty = np.append(np.full(len(mean), ridge), 1e-3)
    coefs = np.zeros(len(penalty))
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (sample_weight * (targets - probs)) - penalty * coefs
        hessian = (design.T * (sample_weight * probs * (1 - probs))) @ design + np.diag(
            penalty
        )
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    weights = coefs[:-1] / std
    return Linear(weights, float(coefs[-1] - mean @ weights))


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> Linear:
    """Fit Platt scaling to map held-out scores to calibrated log odds."""
    positives = np.count_nonzero(labels)
    negatives = np.count_nonzero(labels == 0)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    return fit_logistic(scores[:, None], targets, ridge=1e-3)


@dataclass(frozen=True)
class Tree:
    """A leaf with a `value`, or a split that sends rows with `feature <= threshold` to `low`."""

    value: float
    feature: int = 0
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        predictions = np.full(len(features), self.value)
        if self.low is not None:
            is_low = features[:, self.feature] <= self.threshold
            predictions[is_low] = self.low.predict(features[is_low])
            predictions[~is_low] = self.high.predict(features[~is_low])
        return predictions

    def as_sql(self, features: str) -> str:
        """Return the prediction as a Spark SQL expression over a feature array."""
        if self.low is None:
            return f"{self.value!r}D"
        branches = f"{self.low.as_sql(features)}, {self.high.as_sql(features)}"
        return f"if({features}[{self.feature}] <= {self.threshold!r}D, {branches})"


def fit_decision_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_rows=2
) -> Tree:
    """Fit a decision tree using Gini impurity. Leaves hold the fraction of positive labels."""
    return _grow_tree(
        features,
        labels.astype(float),
        np.ones(len(labels)),
        max_depth,
        min_rows,
        ridge=0.0,
    )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    learning_rate=0.5,
) -> list[Tree]:
    """Fit gradient-boosted trees with logistic loss. Their predictions sum to log odds."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = sigmoid(log_odds)
        gradient = learning_rate * (labels - probs)
        hessian = probs * (1 - probs)
        trees.append(
            _grow_tree(features, gradient, hessian, max_depth, min_rows=5, ridge=1.0)
        )
        log_odds += trees[-1].predict(features)
    return trees


def _grow_tree(
    features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    max_depth: int,
    min_rows: int,
    ridge: float,
) -> Tree:
    """Grow a tree greedily by Newton gain, equivalent to impurity reduction for unit Hessians."""
    grad_sum = gradient.sum()
    hess_sum = hessian.sum()
    num_rows = len(gradient)
    best_gain = grad_sum**2 / (hess_sum + ridge) + 1e-9
    best_split = None
    for feature in range(features.shape[1] if max_depth else 0):
        values, bin_ids, counts = np.unique(
            features[:, feature], return_inverse=True, return_counts=True
        )
        low_grad, low_hess, low_rows = (
            np.cumsum(sums)[:-1]
            for sums in (
                np.bincount(bin_ids, gradient),
                np.bincount(bin_ids, hessian),
                counts,
            )
        )
        gains = low_grad**2 / (low_hess + ridge) + (grad_sum - low_grad) ** 2 / (
            hess_sum - low_hess + ridge
        )
        gains[np.minimum(low_rows, num_rows - low_rows) < min_rows] = 0
        if len(gains) and gains.max() > best_gain:
            index = gains.argmax()
            best_gain = gains[index]
            best_split = (feature, float(values[index : index + 2].mean()))

    value = float(grad_sum / (hess_sum + ridge))
    if best_split is None:
        return Tree(value)
    is_low = features[:, best_split[0]] <= best_split[1]
    branches = (
        _grow_tree(
            features[mask],
            gradient[mask],
            hessian[mask],
            max_depth - 1,
            min_rows,
            ridge,
        )
        for mask in (is_low, ~is_low)
    )
    return Tree(value, *best_split, *branches)
