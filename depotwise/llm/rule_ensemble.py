"""A sparse ensemble of interpretable rules, based on Friedman and Popescu's RuleFit (2008).

Shallow gradient-boosted trees generate candidate rules: every path from a root is a conjunction of
threshold conditions. L1-regularized logistic regression selects a small subset, which is compiled
to a single column expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from depotwise.llm.arrays import sigmoid

_TREES, _DEEPEST, _LEARNING_RATE = 60, 3, 0.15
# Row and feature subsampling rates per tree, to decorrelate the trees.
_ROW_SHARE, _STATISTIC_SHARE = 0.6, 0.6


class ThresholdCondition(NamedTuple):
    statistic: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[ThresholdCondition, ...]


def evaluate_rule(
    rule: Rule, features: Column | Mapping[str, np.ndarray]
) -> Column | np.ndarray:
    """Return whether all conditions hold, given a struct column or a mapping of named arrays."""
    predicates = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """The log-odds of label 1 are ``intercept`` plus the weights of the rules that fire."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Mapping[str, np.ndarray],
        labels: np.ndarray,
        sparsity: float = 0.06,
        seed: int = 0,
    ) -> RuleEnsemble:
        """Fit to binary labels with an L1 penalty of ``sparsity * sqrt(len(labels))``.

        Unless both classes are present, the model has no rules and the intercept is the smoothed
        prior log-odds.
        """
        prior_logit = math.log(
            (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
        )
        if len(np.unique(labels)) < 2:
            return cls(prior_logit, {})
        candidate_rules = _generate_boosted_rules(
            features, labels, prior_logit, np.random.default_rng(seed)
        )
        # Deduplicate rules that split the rows identically, keeping the shortest.
        rules_by_split = {}
        for rule in sorted(candidate_rules, key=len):
            fired = evaluate_rule(rule, features)
            rules_by_split.setdefault(np.packbits(fired ^ fired[0]).tobytes(), rule)
        rules = list(rules_by_split.values())

        columns = [
            np.ones_like(labels, bool),
            *(evaluate_rule(rule, features) for rule in rules),
        ]
        penalty = sparsity * len(labels) ** 0.5
        intercept, *weights = _fit_lasso_logistic(
            np.column_stack(columns), labels, penalty
        ).tolist()
        return cls(
            intercept, {rule: w for rule, w in zip(rules, weights, strict=True) if w}
        )

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as an expression over a struct of features."""
        terms = [
            when(evaluate_rule(rule, features), w).otherwise(0.0)
            for rule, w in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum ``terms`` as a balanced tree, since chained additions would nest one level per term."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _generate_boosted_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior_logit: float,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Grow gradient-boosted trees and yield the path to each of their nodes."""
    sort_orders = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    features_per_tree = math.ceil(_STATISTIC_SHARE * len(sort_orders))
    logits = np.full(len(labels), prior_logit)
    for tree_index in range(_TREES):
        probs = sigmoid(logits)
        in_bag = rng.random(len(labels)) < _ROW_SHARE
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_names = rng.permutation(list(sort_orders))[:features_per_tree].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            sample_mask, splits = node_mask & in_bag, []
            for name in feature_names if len(path) <= tree_index % _DEEPEST else ():
                rows = sort_orders[name][sample_mask[sort_orders[name]]]
                split = _find_best_split(
                    features[name][rows], residuals[rows], hessians[rows]
                )
                splits.append((*split, name))
            gain, threshold, name = max(splits, default=(0, 0, ""))
            if gain <= 0:
                newton_step = residuals[sample_mask].sum() / (
                    hessians[sample_mask].sum() + 1
                )
                logits[node_mask] += _LEARNING_RATE * newton_step
                continue
            for condition in (
                ThresholdCondition(name, False, threshold),
                ThresholdCondition(name, True, threshold),
            ):
                yield (*path, condition)
                nodes.append(
                    (
                        (*path, condition),
                        node_mask & evaluate_rule((condition,), features),
                    )
                )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the log-likelihood gain and threshold of the best split of sorted ``values``."""
    midpoints = (values[:-1] + values[1:]) / 2
    split_indices = np.flatnonzero(midpoints < values[1:])
    if not len(split_indices):
        return 0.0, 0.0
    cum_residuals = np.cumsum(residuals)
    cum_hessians = np.cumsum(hessians)
    left_scores = cum_residuals[split_indices] ** 2 / (cum_hessians[split_indices] + 1)
    right_scores = (cum_residuals[-1] - cum_residuals[split_indices]) ** 2 / (
        cum_hessians[-1] - cum_hessians[split_indices] + 1
    )
    gains = left_scores + right_scores - cum_residuals[-1] ** 2 / (cum_hessians[-1] + 1)
    return float(gains.max()), float(midpoints[split_indices[gains.argmax()]])


def _fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit by proximal Newton steps, each solved by coordinate descent. Column 0 is not penalized."""
    packed = np.packbits(design_matrix, axis=1)
    row_keys = np.ascontiguousarray(packed).view(f"V{packed.shape[1]}").ravel()
    _, first_indices, inverse_indices = np.unique(
        row_keys, return_index=True, return_inverse=True
    )
    unique_rows = design_matrix[first_indices].astype(float)
    counts = np.bincount(inverse_indices)
    positives = np.bincount(inverse_indices, labels)
    penalties = penalty * (np.arange(design_matrix.shape[1]) > 0)

    def objective(weights: np.ndarray) -> float:
        logits = unique_rows @ weights
        return (
            counts @ np.logaddexp(0, logits)
            - positives @ logits
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(25):
        probs = sigmoid(unique_rows @ weights)
        hessian = (
            unique_rows.T
            * (counts * np.maximum(probs * (1 - probs), 1e-5))
            @ unique_rows
        )
        neg_gradient, proposal = (
            unique_rows.T @ (positives - counts * probs),
            weights.copy(),
        )
        for sweep in range(60):
            # Most sweeps only update the active set (the nonzero weights).
            for j in np.flatnonzero(proposal) if sweep % 10 else range(len(weights)):
                unpenalized = neg_gradient[j] + hessian[j, j] * proposal[j]
                soft_thresholded = (
                    math.copysign(max(abs(unpenalized) - penalties[j], 0), unpenalized)
                    / hessian[j, j]
                )
                if soft_thresholded != proposal[j]:
                    neg_gradient -= hessian[j] * (soft_thresholded - proposal[j])
                    proposal[j] = soft_thresholded
        best_weights = min(
            (weights + (proposal - weights) / 2**n for n in range(6)), key=objective
        )
        improvement, weights = (
            objective(weights) - objective(best_weights),
            best_weights,
        )
        if improvement < 1e-4 * objective(best_weights):
            break
    return weights
