"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions. Lasso
logistic regression then selects a sparse subset of the rules. The result is a single Spark column expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

_MAX_THRESHOLDS = 63
_LEARNING_RATE = 0.3
_MIN_ROWS_PER_NODE = 2
# Fraction of rows and features sampled for each tree, so that the trees generate different rules.
_SUBSAMPLE = 0.6
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 12, 30, 1e-3
_BATCH_ROWS = 4096

Statistics = dict[str, np.ndarray]


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """A model whose log odds are the intercept plus the weights of the matching rules. `str()` lists the rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over columns named after the model's features."""
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            matches = reduce(
                operator.and_,
                (condition.holds(col(condition.statistic)) for condition in rule),
            )
            terms.append(when(matches, weight).otherwise(0.0))
        # Sum pairwise to keep the expression tree shallow, however many rules there are.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: Statistics,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. If either class is missing, the model is just the smoothed positive rate."""
    base_log_odds = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(base_log_odds, {})
    # Deduplicate rules that match the same rows or complementary rows, keeping the shortest.
    unique_rules = {}
    for rule in sorted(
        _generate_tree_rules(features, labels, base_log_odds, n_trees, max_depth, seed),
        key=len,
    ):
        mask = _holds(rule, features)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(unique_rules.values())
    design_matrix = np.column_stack(
        [np.ones(len(labels), bool), *(_holds(rule, features) for rule in rules)]
    )
    intercept, *weights = fit_lasso_logistic(
        design_matrix, labels, penalty=0.1 / np.sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean log loss plus `penalty` times the L1 norm of the weights. The first column is not penalised.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    """
    weights = np.zeros(design_matrix.shape[1])
    penalties = np.where(np.arange(len(weights)) > 0, penalty, 0.0)
    for _ in range(_NEWTON_STEPS):
        gradient = np.zeros(len(weights))
        hessian = np.zeros((len(weights), len(weights)))
        for start in range(0, len(labels), _BATCH_ROWS):
            batch = design_matrix[start : start + _BATCH_ROWS].astype(float)
            probs = _sigmoid(batch @ weights)
            gradient += (
                (probs - labels[start : start + _BATCH_ROWS]) @ batch / len(labels)
            )
            batch *= np.sqrt(np.maximum(probs * (1 - probs), 1e-3) / len(labels))[
                :, None
            ]
            hessian += batch.T @ batch
        previous_weights = weights.copy()
        for _ in range(_SWEEPS):
            for column in np.flatnonzero(
                (weights != 0) | (np.abs(gradient) > penalties)
            ):
                rho = weights[column] * hessian[column, column] - gradient[column]
                weight = (
                    np.sign(rho)
                    * max(abs(rho) - penalties[column], 0)
                    / hessian[column, column]
                )
                gradient += (weight - weights[column]) * hessian[column]
                weights[column] = weight
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def _generate_tree_rules(
    features: Statistics,
    labels: np.ndarray,
    base_log_odds: float,
    n_trees: int,
    max_depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees on the log loss and yield the path to each non-root node as a rule."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), base_log_odds)
    rng = np.random.default_rng(seed)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residual = labels - probs
        hessian = probs * (1 - probs)
        sampled_features = [name for name in features if rng.random() < _SUBSAMPLE]
        nodes = [((), np.flatnonzero(rng.random(len(labels)) < _SUBSAMPLE))]
        for path, rows in nodes:
            split = len(path) < max_depth and _find_best_split(
                sampled_features, bins, rows, residual[rows], hessian[rows]
            )
            if not split:
                leaf_value = residual[rows].sum() / (hessian[rows].sum() + 1)
                log_odds[_holds(path, features)] += _LEARNING_RATE * leaf_value
                continue
            name, threshold_index = split
            for is_above in (False, True):
                condition = Condition(
                    name, is_above, float(thresholds[name][threshold_index])
                )
                nodes.append(
                    ((*path, condition), rows[condition.holds(features[name][rows])])
                )
                # Keep only the last bound per feature and direction, since it is the tightest.
                yield tuple({bound[:2]: bound for bound in (*path, condition)}.values())


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at evenly spaced quantiles and in the widest gaps."""
    distinct = np.unique(values)
    ranks = np.searchsorted(
        distinct,
        np.quantile(values, np.linspace(0, 1, _MAX_THRESHOLDS), method="lower"),
    )
    indices = np.union1d(
        ranks[ranks < len(distinct) - 1],
        np.argsort(np.diff(distinct))[-_MAX_THRESHOLDS:],
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_split(
    feature_names: Sequence[str],
    bins: Statistics,
    rows: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[str, int] | None:
    """Return the feature and threshold index with the highest gain, if any. Of tied thresholds, pick the middle one."""
    best_split = None
    best_gain = residual.sum() ** 2 / (hessian.sum() + 1) + 1e-9
    for name in feature_names if len(rows) else ():
        cum_count, cum_residual, cum_hessian = (
            np.cumsum(np.bincount(bins[name][rows], weights))
            for weights in (None, residual, hessian)
        )
        gain = cum_residual**2 / (cum_hessian + 1) + (
            cum_residual[-1] - cum_residual
        ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
        gain[np.minimum(cum_count, len(rows) - cum_count) < _MIN_ROWS_PER_NODE] = 0
        if gain.max() > best_gain:
            best_indices = np.flatnonzero(gain == gain.max())
            best_split = (name, int(best_indices[len(best_indices) // 2]))
            best_gain = gain.max()
    return best_split


def _holds(rule: Rule, features: Statistics) -> np.ndarray:
    all_true = np.ones(len(next(iter(features.values()))), bool)
    return reduce(
        operator.and_,
        (condition.holds(features[condition.statistic]) for condition in rule),
        all_true,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
