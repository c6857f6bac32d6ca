"""A sparse rule ensemble (RuleFit): boosted tree paths weighted by lasso logistic regression.

The method is from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). The model
is fitted in memory on a bounded sample and compiled to a column expression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CUT_POINTS = 64
MIN_LEAF_ROWS = 2
LEARNING_RATE = 0.2
SUBSAMPLE_FRACTION = 0.7
LOSS_TOLERANCE = 1e-6
SWEEPS_PER_STEP = 20


class Condition(NamedTuple):
    statistic: str
    above: bool
    cut: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a single expression over a struct of features."""
        contributions = [
            F.when(evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        log_odds = F.aggregate(
            F.array(*contributions), F.lit(self.intercept), lambda acc, x: acc + x
        )
        return 1 / (1 + F.exp(-log_odds))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def evaluate_rule(rule: Rule, features):
    """Return whether all conditions hold, given a struct column or a dict of feature arrays."""
    return reduce(
        and_,
        (
            features[name] > cut if above else features[name] <= cut
            for name, above, cut in rule
        ),
    )


def fit_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 60,
    max_depth: int = 3,
    penalty: float = 0.2,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to binary labels.

    If either class is missing, the model predicts the smoothed prior, which is 0.5 for empty input.
    The L1 penalty is scaled by 1 / sqrt(row count) to match the standard error of the weights.
    """
    prior = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    candidates = _generate_candidate_rules(
        features, labels, prior, n_trees, max_depth, np.random.default_rng(seed)
    )
    # Deduplicate rules that cover the same rows, keeping the shortest.
    rules_by_coverage = {
        np.packbits(evaluate_rule(rule, features)).tobytes(): rule
        for rule in sorted(candidates, key=len, reverse=True)
    }
    rules = list(rules_by_coverage.values())
    design = np.array(
        [np.ones(len(labels), bool), *(evaluate_rule(rule, features) for rule in rules)]
    )
    intercept, *weights = _fit_lasso_logistic(
        design, labels, penalty / math.sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _generate_candidate_rules(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Grow gradient-boosted trees with row and feature subsampling, yielding each node's path."""
    cut_points = {
        name: _compute_cut_points(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(cut_points[name], values)
        for name, values in features.items()
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_features = rng.permutation(list(features))[
            : math.ceil(len(features) / 2)
        ].tolist()
        sample_mask = rng.random(len(labels)) < SUBSAMPLE_FRACTION
        stack: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            sampled_rows = rows[sample_mask[rows]]
            binned = {
                name: bins[name][sampled_rows]
                for name in sampled_features
                if len(path) < max_depth
            }
            split = _find_best_split(
                binned, residuals[sampled_rows], hessians[sampled_rows]
            )
            if split is None:
                leaf_value = residuals[sampled_rows].sum() / (
                    hessians[sampled_rows].sum() + 1
                )
                log_odds[rows] += LEARNING_RATE * leaf_value
                continue
            name, split_bin = split
            for above in (False, True):
                branch = (
                    *path,
                    Condition(name, above, float(cut_points[name][split_bin])),
                )
                yield branch
                stack.append((branch, rows[(bins[name][rows] > split_bin) == above]))


def _compute_cut_points(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at the quantiles and the widest gaps."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.linspace(0, 1, MAX_CUT_POINTS), method="lower")
    widest_gaps = np.argsort(np.diff(distinct))[-MAX_CUT_POINTS // 4 :]
    left_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    left_indices = left_indices[left_indices < len(distinct) - 1]
    return (distinct[left_indices] + distinct[left_indices + 1]) / 2


def _find_best_split(
    binned: dict[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> tuple[str, int] | None:
    """Return the best split's feature and last left bin, or None if no split reduces the loss."""
    best_split = None
    best_gain = residuals.sum() ** 2 / (hessians.sum() + 1)
    for name, bins in binned.items():
        left_sums = np.cumsum(
            [np.bincount(bins, weights, 1) for weights in (None, residuals, hessians)],
            1,
        )
        counts, residual_sums, hessian_sums = np.stack(
            [left_sums, left_sums[:, -1:] - left_sums], axis=1
        )
        gains = (residual_sums**2 / (hessian_sums + 1)).sum(axis=0) * (
            counts.min(axis=0) >= MIN_LEAF_ROWS
        )
        if gains.max() > best_gain:
            tied_bins = np.flatnonzero(gains == gains.max())
            best_split = (name, int(tied_bins[len(tied_bins) // 2]))
            best_gain = gains.max()
    return best_split


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit one weight per row of ``design`` using the proximal Newton method.

    The first weight is the intercept and is not penalized.
    """
    penalties = np.r_[0.0, np.full(len(design) - 1, penalty)]

    def compute_log_odds(weights: np.ndarray) -> np.ndarray:
        return weights[weights != 0] @ design[weights != 0]

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = compute_log_odds(weights)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds) + penalties @ abs(
            weights
        )

    weights = np.zeros(len(design))
    while True:
        loss = compute_loss(weights)
        probs = _sigmoid(compute_log_odds(weights))
        errors = (probs - labels) / len(labels)
        gradient = np.array([rule_mask @ errors for rule_mask in design])
        active = (weights != 0) | (abs(gradient) > penalties)
        scaled = design[active] * np.sqrt(probs * (1 - probs) + 1e-6, dtype=np.float32)
        hessian = (scaled @ scaled.T).astype(np.float64) / len(labels)
        step = np.zeros(len(design))
        step[active] = _run_coordinate_descent(
            weights[active], gradient[active], hessian, penalties[active]
        )
        while compute_loss(weights + step) > loss + LOSS_TOLERANCE:
            step /= 2
        weights = weights + step
        if loss - compute_loss(weights) < LOSS_TOLERANCE:
            return weights


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: Sequence[float],
) -> np.ndarray:
    """Return a step that reduces an L1-penalized quadratic by coordinate-wise soft-thresholding."""
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    for _ in range(SWEEPS_PER_STEP):
        for i, curvature in enumerate(hessian.diagonal()):
            rho = weights[i] * curvature - current_gradient[i]
            new_weight = math.copysign(max(abs(rho) - penalties[i], 0), rho) / curvature
            if new_weight != weights[i]:
                current_gradient += (new_weight - weights[i]) * hessian[i]
                weights[i] = new_weight
    return weights - initial_weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
