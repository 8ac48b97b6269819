"""Sparse rule ensembles (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008).

Shallow gradient-boosted trees generate candidate rules: each path from a root is a conjunction of threshold
conditions. A lasso selects a sparse subset, which is compiled into a single Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.llm.examples import sigmoid

LEARNING_RATE = 0.15
# Row and feature subsampling rates per tree.
BAG_SHARE, STATISTIC_SHARE = 0.7, 0.5
LASSO_STEPS = 1500


@dataclass(frozen=True, order=True)
class Condition:
    """A predicate on one feature: `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on a NumPy array or Spark column of feature values."""
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])

    def probability(self) -> Column:
        """Return the predicted probability as an expression over columns named after the features."""
        margin = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            matches_rule = reduce(
                operator.and_,
                (condition.holds(F.col(condition.statistic)) for condition in rule),
            )
            margin += F.when(matches_rule, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-margin))


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. If either class is missing, return only a smoothed log-odds intercept."""
    num_positives = int(labels.sum())
    log_odds = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return RuleEnsemble(log_odds, {})
    candidate_rules = set(
        _generate_candidate_rules(
            features, labels, log_odds, trees, depth, np.random.default_rng(seed)
        )
    )
    # Deduplicate rules that match the same examples, keeping the shortest.
    rule_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(candidate_rules, key=lambda rule: (len(rule), rule)):
        masks = (condition.holds(features[condition.statistic]) for condition in rule)
        rule_by_coverage.setdefault(
            reduce(operator.and_, masks, np.ones(len(labels), bool)).tobytes(), rule
        )
    coverage = np.column_stack(
        [np.frombuffer(mask_bytes, bool) for mask_bytes in rule_by_coverage]
    )
    # The first rule is empty and always matches, so its weight is the intercept.
    intercept, *weights = _fit_logistic_lasso(coverage, labels, penalty).tolist()
    weighted_rules = zip(list(rule_by_coverage.values())[1:], weights, strict=True)
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in weighted_rules if weight}
    )


def _generate_candidate_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    log_odds: float,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to every node as a candidate rule."""
    margin = np.full(len(labels), log_odds)
    for _ in range(trees):
        probs = sigmoid(margin)
        residual = labels - probs
        in_bag = rng.random(len(labels)) < BAG_SHARE
        feature_names = rng.permutation(list(features))[
            : max(1, round(STATISTIC_SHARE * len(features)))
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, indices = nodes.pop()
            yield tuple(sorted(path))
            branches = (
                _find_best_split(
                    features, feature_names, residual, indices[in_bag[indices]]
                )
                if len(path) < depth
                else ()
            )
            nodes += [
                (
                    (*path, branch),
                    indices[branch.holds(features[branch.statistic][indices])],
                )
                for branch in branches
            ]
            if not branches:
                hessian = (probs[indices] * (1 - probs[indices])).sum()
                margin[indices] += (
                    LEARNING_RATE * residual[indices].sum() / (hessian + 1)
                )


def _find_best_split(
    features: Mapping[str, np.ndarray],
    feature_names: Sequence[str],
    residual: np.ndarray,
    indices: np.ndarray,
) -> tuple[Condition, ...]:
    """Return both branch conditions of the split that most reduces residual variance, or `()` if none reduces it."""
    best_gain = 1e-9
    branches = ()
    count = len(indices)
    for name in feature_names if count > 1 else ():
        sorted_indices = indices[np.argsort(features[name][indices], kind="stable")]
        values = features[name][sorted_indices]
        left_counts = np.arange(1, count)
        left_sums = np.cumsum(
            residual[sorted_indices] - residual[sorted_indices].mean()
        )[:-1]
        gains = np.where(
            values[1:] > values[:-1],
            left_sums**2 * count / (left_counts * (count - left_counts)),
            0,
        )
        if gains[split_idx := gains.argmax()] > best_gain:
            best_gain = gains[split_idx]
            threshold = float(values[split_idx : split_idx + 2].mean())
            branches = Condition(name, False, threshold), Condition(
                name, True, threshold
            )
    return branches


def _fit_logistic_lasso(
    coverage: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L1-penalised logistic regression by greedy coordinate descent with Newton steps. The first weight is unpenalised."""
    # Collapse examples that match the same set of rules into one weighted example.
    _, unique_indices, group_ids = np.unique(
        np.packbits(coverage, axis=1), axis=0, return_index=True, return_inverse=True
    )
    rule_matrix = coverage[unique_indices].T.astype(float)
    freq = np.bincount(group_ids) / len(labels)
    positive_freq = np.bincount(group_ids, labels) / len(labels)
    penalties = np.r_[0.0, np.full(len(rule_matrix) - 1, penalty)]
    weights = np.zeros(len(rule_matrix))
    margin = np.zeros(len(unique_indices))
    for _ in range(LASSO_STEPS):
        probs = sigmoid(margin)
        gradient = rule_matrix @ (freq * probs - positive_freq)
        hessian = rule_matrix @ (freq * probs * (1 - probs)) + 1e-12
        unpenalised = weights - gradient / hessian
        step = np.clip(
            np.sign(unpenalised)
            * np.maximum(np.abs(unpenalised) - penalties / hessian, 0)
            - weights,
            -1,
            1,
        )
        loss_delta = (
            gradient * step
            + hessian * step**2 / 2
            + penalties * (np.abs(weights + step) - np.abs(weights))
        )
        if loss_delta[best_idx := loss_delta.argmin()] > -1e-9:
            break
        weights[best_idx] += step[best_idx]
        margin += step[best_idx] * rule_matrix[best_idx]
    return weights
