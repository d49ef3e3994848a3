"""Calibrate classifier logits into probabilities and select a threshold for a target recall.

Both operations take a histogram as input, so they scale to any number of held-out examples.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from depotwise.llm.arrays import sigmoid


@dataclass(frozen=True)
class Calibration:
    """``probability = sigmoid(slope * logit + intercept)``, with a positive slope."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> Calibration:
        """Fit Platt scaling by Newton's method. Label smoothing avoids divergence on separable data."""
        positives = counts[labels].sum()
        negatives = counts[~labels].sum()
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        features = np.column_stack([logits, np.ones(len(logits))])

        def loss(params: np.ndarray) -> float:
            return counts @ (
                np.logaddexp(0, features @ params) - targets * (features @ params)
            )

        params = np.zeros(2)
        for _ in range(50):
            probs = sigmoid(features @ params)
            hessian = features.T * (
                counts * probs * (1 - probs)
            ) @ features + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (counts * (targets - probs)))
            params = min(
                (params + step / 2**halvings for halvings in range(10)), key=loss
            )
        return cls(*map(float, params)) if params[0] > 0 else cls()

    def __call__(self, logits: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * logits + self.intercept)


def threshold_for_recall(
    scores: np.ndarray, counts: np.ndarray, recall: float
) -> float:
    """Return the highest threshold that an unseen positive meets with probability >= ``recall``.

    ``scores`` are the scores of held-out positives. If there are too few to guarantee the target
    recall, the lowest score is returned.
    """
    order = np.argsort(scores)
    max_false_negatives = max(0, math.floor((1 - recall) * (counts.sum() + 1)) - 1)
    return float(
        scores[order][
            np.searchsorted(np.cumsum(counts[order]), max_false_negatives, "right")
        ]
    )
